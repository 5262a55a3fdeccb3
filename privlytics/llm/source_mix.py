"""Mixing sources to target weights by dependent rounding.

Every source gets a share of a total budget of words.  A document of a source
should then be taken ``target / size of the source`` times, which is a whole
number plus a fractional copy probability.  The fractions are rounded so that
the words of a source stay at its target: documents are paired, and the pair
randomly moves words from one to the other until one probability becomes 0 or 1.
The open document goes on to the next pair.  Groups of documents are reduced in
parallel, their open documents form the groups of the next level, and so on up
a tree, so no source has to meet in one task.

Documents of like size are paired first.  The last open documents of a source,
one for each size class, are then decided from large to small so that they fill
the words still due; what remains is about the size of the smallest of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from privlytics.session import fresh_path

FAN_IN = 32
WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: str) -> F.Column:
    """Words of a text column as runs of characters other than ASCII white space; null counts 0."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Target words of every source: ``source``, ``source_size``, ``target``.

    Sources in code point order, null last, take the ``weights`` in turn.
    ``share`` times all words are dealt by weight; a target stops at ``most``
    times its source's size and the rest is dealt again among the others.  That
    ends at one level: the target is the smaller of the cap and the weight times
    the level, and the level follows from the sources sorted by cap per weight.
    The table has one row per source.
    """
    every = Window.orderBy(F.col("source").isNull(), F.col("source"))
    by_cap = Window.orderBy("full_at", F.col("source").isNull(), F.col("source"))
    total = Window.partitionBy()
    ranked = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(every) - 1) % len(weights) + 1))
        .withColumn("cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("full_at", F.col("cap") / F.col("weight"))
    )
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    levels = (
        ranked.withColumn("capped", F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        .withColumn("open_weight", F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("goal", F.sum("source_size").over(total) * F.lit(float(share)))
        .withColumn("level", (F.col("goal") - F.col("capped")) / F.col("open_weight"))
        .withColumn("place", F.row_number().over(by_cap))
    )
    # The first source that its own level does not fill sets the level for itself and all after it.
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("place", "level"))).over(total)["level"]
    target = F.least("cap", F.coalesce(F.col("weight") * level, F.col("cap")))
    return levels.select("source", "source_size", target.alias("target"))


# The documents of a group meet one after another.  ``acc.open`` is the one still undecided, ``x`` the next, and ``p``
# their copy probabilities.  ``up`` words can move into the open one and ``down`` words out of it before either is
# decided; the draw between both keeps every document's expected copies.
ROUND_GROUP = """
aggregate(
  slice(members, 2, size(members)),
  named_struct('open', members[0], 'done', cast(array() AS array<struct<doc_id: {id_type}, size: bigint, copies: int>>)),
  (acc, x) -> transform(
    transform(
      array(named_struct(
        'o', acc.open, 'x', x,
        'up', least(acc.open.size * (1 - acc.open.p), x.size * x.p),
        'down', least(acc.open.size * acc.open.p, x.size * (1 - x.p)),
        'draw', pmod(xxhash64(acc.open.doc_id, x.doc_id, {seed}), 9007199254740992) / 9007199254740992D)),
      m -> CASE
        WHEN m.draw * (m.up + m.down) < m.down AND m.up = m.o.size * (1 - m.o.p)
          THEN named_struct('decided', m.o, 'extra', 1, 'kept', m.x, 'p', m.x.p - m.up / m.x.size)
        WHEN m.draw * (m.up + m.down) < m.down
          THEN named_struct('decided', m.x, 'extra', 0, 'kept', m.o, 'p', m.o.p + m.up / m.o.size)
        WHEN m.down = m.o.size * m.o.p
          THEN named_struct('decided', m.o, 'extra', 0, 'kept', m.x, 'p', m.x.p + m.down / m.x.size)
        ELSE named_struct('decided', m.x, 'extra', 1, 'kept', m.o, 'p', m.o.p - m.down / m.o.size)
      END),
    r -> named_struct(
      'open', named_struct('turn', r.kept.turn, 'doc_id', r.kept.doc_id, 'size', r.kept.size, 'base', r.kept.base,
                           'p', greatest(0D, least(1D, r.p))),
      'done', array_append(acc.done, named_struct('doc_id', r.decided.doc_id, 'size', r.decided.size,
                                                  'copies', r.decided.base + r.extra))))[0])
"""

# The last open documents of a source, largest first.  ``due`` is the number of words still to take and ``rest`` what
# the documents not yet seen hold.  A document is taken if it fits, or if going over by it misses less than going without.
ROUND_LAST = """
aggregate(
  members,
  named_struct(
    'due', aggregate(members, 0D, (sum, x) -> sum + x.p * x.size),
    'rest', aggregate(members, 0L, (sum, x) -> sum + x.size),
    'done', cast(array() AS array<struct<doc_id: {id_type}, size: bigint, copies: int>>)),
  (acc, x) -> transform(
    array(IF(x.size <= acc.due OR x.size - acc.due < acc.due - (acc.rest - x.size), 1, 0)),
    extra -> named_struct(
      'due', acc.due - extra * x.size,
      'rest', acc.rest - x.size,
      'done', array_append(acc.done, named_struct('doc_id', x.doc_id, 'size', x.size, 'copies', x.base + extra))))[0],
  acc -> acc.done)
"""


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                seed: int = 7, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How many words of each document a mix of all sources takes.

    Returns ``doc_id``, ``size`` (words of the document), ``source_size`` and
    ``target`` (words of its source and words the mix should take of it) and
    ``taken``: 0, 1 or 2 times the size for ``most`` = 2.  A source's taken words
    differ from its target by less than its last small documents hold.  Documents
    without text or words take 0; rows without a source form one source; an empty
    table gives an empty result; other columns are ignored.  Ids must be unique.
    The same rows and seed give the same result however they are partitioned.
    """
    spark = docs.sparkSession
    folder = fresh_path(spark, "source-mix")
    id_type = docs.schema[id_col].dataType.simpleString()
    docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"), count_words(text_col).alias("size"),
    ).write.parquet(f"{folder}/sizes")
    sizes = spark.read.parquet(f"{folder}/sizes")
    targets = source_targets(sizes, weights, share, most)
    planned = (
        sizes.withColumnRenamed("source", "of").join(targets, F.col("of").eqNullSafe(F.col("source")))
        .withColumn("times", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
        .withColumn("base", F.floor("times").cast("int"))
        .withColumn("p", F.when(F.col("size") > 0, F.col("times") - F.col("base")).otherwise(0.0))
        .withColumn("kind", F.floor(F.log2(F.greatest("size", F.lit(1)))).cast("int"))
        .select("source", "source_size", "target", "kind", "doc_id", "size", "base", "p")
    )
    planned.write.parquet(f"{folder}/planned")
    planned = spark.read.parquet(f"{folder}/planned")
    whole = planned.where("p = 0").select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("base")).alias("taken"))

    source = ["source", "source_size", "target"]
    largest = planned.where("p > 0").groupBy("source", "kind").count().agg(F.max("count")).first()[0] or 0
    groups = -(-largest // FAN_IN)
    undecided = planned.where("p > 0").select(
        *source, "kind", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(max(groups, 1))).alias("group"),
        F.struct(F.xxhash64("doc_id", F.lit(seed + 1)).alias("turn"), "doc_id", "size", "base", "p").alias("open"))
    decided, level = [], 0
    while groups:
        (undecided.groupBy(*source, "kind", "group").agg(F.sort_array(F.collect_list("open")).alias("members"))
         .select(*source, "kind", "group", F.expr(ROUND_GROUP.format(id_type=id_type, seed=seed)).alias("rounded"))
         .select(*source, "kind", "group", "rounded.open", "rounded.done").write.parquet(f"{folder}/level-{level}"))
        rounded = spark.read.parquet(f"{folder}/level-{level}")
        decided.append(rounded.select(*source, F.explode("done").alias("d")))
        undecided = rounded.select(*source, "kind", F.floor(F.col("group") / FAN_IN).alias("group"), "open")
        level, groups = level + 1, -(-groups // FAN_IN) if groups > 1 else 0
    last = (
        undecided.groupBy(*source)
        .agg(F.sort_array(F.collect_list(F.struct("open.size", "open.turn", "open.doc_id", "open.base", "open.p")), asc=False).alias("members"))
        .select(*source, F.explode(F.expr(ROUND_LAST.format(id_type=id_type))).alias("d"))
    )
    result = whole
    for part in [*decided, last]:
        result = result.unionByName(part.select(
            "d.doc_id", "d.size", "source_size", "target", (F.col("d.size") * F.col("d.copies")).alias("taken")))
    return result.withColumnRenamed("doc_id", id_col)
