"""Near-duplicate documents: a Jaccard join of word shingles with adaptive multi-match prefixes.

Put all shingles in one fixed order.  Two documents with a Jaccard similarity of
at least t share t of the larger one's shingles, so the first (1 - t) n + m
shingles of each must have m in common.  Longer prefixes cost more to compare but
let fewer documents through.  That is used twice:

1. Every document sends a prefix of about half its shingles, in hash order, to the
   tasks that hold the postings.  Documents with too few shared shingles are done.
   Of the others, shingles that too many documents have are set aside as far as the
   required matches allow, and the rest tells which documents can be linked at all.
2. These groups are solved one by one.  Each document orders its shingles by how
   many documents of the group have them and lengthens its prefix while that saves
   more comparisons than it costs.  Documents with enough matches are compared in
   full.  A document that is linked already is not compared again, so a group of
   thousands of copies takes about as many comparisons as it has members.

Documents with equal sets are one from the start.  Shingles are 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from privlytics.llm.batches import slices
from privlytics.operators.components import connected_components
from privlytics.llm.words import mix, shingle_hashes
from privlytics.session import fresh_path

PER_RANGE = 2_000_000  # shingles that one task compares at a time
REPRESENTATIVES = 16  # about so many documents of a group in blocks are compared with all others of it
FILTER_BITS = 1 << 26  # of the filter that finds the texts still needed; it only saves work


def overlap_needed(n, threshold: float):
    """Shingles that a document with ``n`` must share with any document it is linked to."""
    return np.ceil(np.asarray(n) * threshold - 1e-9).astype(np.int64)


def matches_of(n, threshold: float):
    """Matches asked of the prefixes sent in the first step."""
    return np.maximum(1, (np.asarray(n) * (1 - threshold)).astype(np.int64))


def set_key(shingles: np.ndarray) -> int:
    """One signed 64-bit number for a whole set."""
    return int(mix(mix(shingles).sum(keepdims=True) + np.uint64(len(shingles)))[0].astype(np.int64))


def document_sets(docs: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """``doc_id``, ``n`` (distinct shingles) and ``set`` (key of the set, null without words)."""

    @F.arrow_udf("struct<n: long, set: long>")
    def summary(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            n, keys = [], []
            for part in slices(pa.RecordBatch.from_arrays([texts], names=["text"]), "text", 1 << 20):
                for own in shingle_hashes(part.column("text"), size):
                    n.append(len(own))
                    keys.append(set_key(own) if len(own) else None)
            yield pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(keys, pa.int64())], ["n", "set"])

    return docs.select(F.col(id_col).alias("doc_id"), summary(F.col(text_col)).alias("s")).select("doc_id", "s.n", "s.set")


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Key and shingles of each different set among the texts of a task."""
    seen = set()
    for batch in (part for whole in batches for part in slices(whole, "text", 1 << 20)):
        for own in shingle_hashes(batch.column("text"), size):
            if len(own) and (key := set_key(own)) not in seen:
                seen.add(key)
                yield key, own


def _joined(column: pd.Series, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind)


def possible_links(texts: DataFrame, total: int, size: int, threshold: float) -> DataFrame:
    """Step 1: links ``a``, ``b`` of set keys, such that linked documents end up in one component.

    Each key that may have a partner is there; ``b`` is one of the documents that
    share a shingle with ``a``.  Postings travel as packed arrays, one row per range
    of hashes and task; the number of ranges follows from ``total`` shingles.
    """
    bits = max(0, int(np.ceil(np.log2(max(total, 1) / PER_RANGE))))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(keys: list[int], prefixes: list[np.ndarray], sizes: list[int]) -> pa.RecordBatch:
            shingles = np.concatenate(prefixes)
            owner = np.repeat(np.arange(len(keys), dtype=np.uint16), [len(p) for p in prefixes])
            part = (shingles >> np.uint64(32)).astype(np.uint32) & np.uint32((1 << bits) - 1)
            order = np.argsort(part, kind="stable")
            edges = np.searchsorted(part[order], np.arange((1 << bits) + 1))
            rows = []
            for number, (start, stop) in enumerate(zip(edges[:-1], edges[1:])):
                if stop > start:
                    used, local = np.unique(owner[order[start:stop]], return_inverse=True)
                    rows.append((number, np.array(keys, np.int64)[used].tobytes(), np.array(sizes, np.uint32)[used].tobytes(), len(used),
                                 local.astype(np.uint16).tobytes(), shingles[order[start:stop]].astype(np.uint32).tobytes()))
            kinds = (pa.int32(), pa.binary(), pa.binary(), pa.int32(), pa.binary(), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                              names=["part", "keys", "sizes", "documents", "owner", "shingles"])

        keys, prefixes, sizes, held = [], [], [], 0
        for key, own in _sets(batches, size):
            n = len(own)  # sorted by the highest bits; the ranges go by lower ones, so every prefix spreads over all
            length = int(n - overlap_needed(n, threshold) + matches_of(n, threshold))
            keys.append(key)
            sizes.append(n)
            prefixes.append(own[:length])
            held += length
            if held >= PER_RANGE or len(keys) == 1 << 16:
                yield packed(keys, prefixes, sizes)
                keys, prefixes, sizes, held = [], [], [], 0
        if keys:
            yield packed(keys, prefixes, sizes)

    def shared(rows: pd.DataFrame) -> pd.DataFrame:
        """Shingles of one range that several documents have, dealt to the tasks of these documents."""
        first = np.repeat(np.cumsum(rows["documents"]) - rows["documents"], rows["owner"].str.len() // 2).to_numpy()
        owner = _joined(rows["owner"], "<u2") + first
        keys, sizes = _joined(rows["keys"], "<i8")[owner], _joined(rows["sizes"], "<u4")[owner]
        shingles = _joined(rows["shingles"], "<u4")
        order = np.lexsort((keys, shingles))
        shingles, keys, sizes = shingles[order], keys[order], sizes[order]
        new = np.ones(len(keys), bool)
        new[1:] = (shingles[1:] != shingles[:-1]) | (keys[1:] != keys[:-1])
        shingles, keys, sizes = shingles[new], keys[new], sizes[new]
        start = np.flatnonzero(np.concatenate([[True], shingles[1:] != shingles[:-1]]))
        count = np.diff(np.append(start, len(shingles)))
        some = np.repeat(count > 1, count)
        # Rare first: the documents that have it on a log scale, then the hash.
        place = (np.log2(np.repeat(count, count)) * 6).astype(np.uint32) << np.uint32(24) | shingles >> np.uint32(8)
        first_key = np.repeat(keys[start], count)
        keys, sizes, place, first_key = keys[some], sizes[some], place[some], first_key[some]
        part = (keys & ((1 << bits) - 1)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        edges = np.flatnonzero(np.diff(part[order], prepend=-1))
        out = []
        for own in np.split(order, edges[1:]) if len(order) else []:
            out.append((part[own[0]], *(x[own].tobytes() for x in (keys, sizes, place, first_key))))
        return pd.DataFrame(out, columns=["part", "keys", "sizes", "place", "first"])

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        """Links of the documents with enough shared shingles, without those of their most common ones."""
        keys, sizes, place, first = (_joined(rows[c], k) for c, k in (("keys", "<i8"), ("sizes", "<u4"), ("place", "<u4"), ("first", "<i8")))
        order = np.lexsort((place, keys))
        keys, sizes, place, first = keys[order], sizes[order], place[order], first[order]
        start = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        count = np.diff(np.append(start, len(keys)))
        # The smallest possible partner asks for the fewest matches; one of those is not among the last of the order.
        least = matches_of(overlap_needed(sizes[start], threshold), threshold)
        enough = count >= least
        last = place[np.where(enough, start + count - least, start)]
        kept = np.repeat(enough, count) & (place <= np.repeat(last, count))
        return pd.DataFrame({"a": keys[kept], "b": first[kept]}).drop_duplicates()

    binary = "part int, keys binary, sizes binary, {}"
    return (
        texts.mapInArrow(send, binary.format("documents int, owner binary, shingles binary"))
        .groupBy("part").applyInPandas(shared, binary.format("place binary, first binary"))
        .groupBy("part").applyInPandas(linked, "a long, b long")
    )


def solve_group(keys: np.ndarray, sets: list[np.ndarray], threshold: float) -> list[tuple[int, int]]:
    """Step 2: links that join all documents of a group that are linked with each other."""
    sizes = np.array([len(s) for s in sets])
    known, shingles = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    start = np.cumsum(sizes) - sizes
    links = []
    open_ = np.ones(len(sets), bool)  # documents not linked with any yet looked at

    def postings() -> tuple[np.ndarray, np.ndarray]:
        """Open documents by shingle."""
        own = open_[owner]
        order = np.argsort(shingles[own], kind="stable")
        return owner[own][order], np.concatenate([[0], np.cumsum(np.bincount(shingles[own], minlength=len(known)))])

    holders, edges = postings()
    indexed = left = len(sets)
    for seed in range(len(sets)):
        if not open_[seed]:
            continue
        open_[seed] = False
        left -= 1
        waiting = [seed]
        while waiting and left:
            if left < indexed // 2:
                holders, edges = postings()
                indexed = left
            at = waiting.pop()
            n = sizes[at]
            own = shingles[start[at]:start[at] + n]
            count = edges[own + 1] - edges[own]
            order = np.argsort(count, kind="stable")
            least = int(overlap_needed(n, threshold))
            # Matches asked for, 1 to all that are needed: reading the postings, and comparing those that can have as many.
            asked = np.unique(np.minimum(2 ** np.arange(0, 24), least))
            read = np.cumsum(count[order])[n - least + asked - 1]
            asked = int(asked[np.argmin(read + read / asked * n)])
            prefix = own[order[:n - least + asked]]
            lengths = edges[prefix + 1] - edges[prefix]
            places = np.repeat(edges[prefix] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
            found, matches = np.unique(holders[places], return_counts=True)
            found = found[(matches >= asked) & open_[found] & (sizes[found] >= least) & (n >= overlap_needed(sizes[found], threshold))]
            if not len(found):
                continue
            mine = np.zeros(len(known) + 1, bool)
            mine[own] = True
            spots = np.repeat(start[found] - np.cumsum(sizes[found]) + sizes[found], sizes[found]) + np.arange(sizes[found].sum())
            common = np.add.reduceat(mine[shingles[spots]].astype(np.int64), np.cumsum(sizes[found]) - sizes[found])
            near = found[common >= threshold * (n + sizes[found] - common) - 1e-9]
            open_[near] = False
            left -= len(near)
            waiting += near.tolist()
            links += [(int(keys[seed]), int(keys[x])) for x in near]
    return links


def _member_filter(keys: DataFrame):
    """A test that is true for every one of ``keys`` and for few others, of at most ``FILTER_BITS`` bits."""
    word = F.pmod(F.col("key"), F.lit(FILTER_BITS))
    words = keys.groupBy(F.shiftright(word, 5).alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(key, {FILTER_BITS}) & 31 AS int))")).alias("bits"))
    table = np.zeros(FILTER_BITS // 32, np.uint32)
    found = words.toPandas()
    table[found["at"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return lambda key: bool(table[key % FILTER_BITS >> 5] >> np.uint32(key % 32) & 1)


def open_cells(split: DataFrame, linked: DataFrame, part: int) -> DataFrame:
    """Where documents of groups in blocks must still meet: ``key``, ``group`` and ``cells``, pairs of blocks.

    ``split`` has ``key``, ``group`` and ``n``; ``linked`` the components found so far.  Two
    documents of the largest component need not be compared, so the others are dealt to
    blocks of their own, and those meet each other and all blocks of the largest component.
    """
    named = split.join(linked, F.col("key") == F.col("node"), "left").select("key", "group", "n", F.coalesce("component", "key").alias("component"))
    largest = named.groupBy("group", "component").agg(F.count("*").alias("documents")).groupBy(F.col("group").alias("g")).agg(
        F.max(F.struct("documents", "component"))["component"].alias("largest"))
    other = F.col("component") != F.col("largest")
    dealt = named.join(largest, F.col("group") == F.col("g")).select("key", "group", "n", other.alias("other"))
    blocks = dealt.groupBy(F.col("group").alias("g")).agg(
        *(F.ceil(F.sum(F.when(which, F.col("n"))) * 2 / part).cast("int").alias(name) for name, which in (("others", F.col("other")), ("rest", ~F.col("other")))))
    own = F.pmod(F.xxhash64("key"), F.when(F.col("other"), F.col("others")).otherwise(F.col("rest"))).cast("int")
    placed = dealt.join(blocks.where("others > 0"), F.col("group") == F.col("g")).withColumn("block", F.when(F.col("other"), own).otherwise(F.col("others") + own))
    last = F.when(F.col("other"), F.col("others") + F.col("rest")).otherwise(F.col("others")) - 1
    meets = F.transform(F.filter(F.sequence(F.lit(0), last), lambda x: x != F.col("block")),
                        lambda x: F.struct(F.least(x, F.col("block")).alias("i"), F.greatest(x, F.col("block")).alias("j")))
    return placed.select("key", "group", meets.alias("cells"))


def near_duplicates(docs: DataFrame, threshold: float = 0.75, size: int = 5, part: int = 4_000_000, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Group documents whose sets of ``size``-word shingles have a Jaccard similarity of at least ``threshold``.

    Returns one row per document: ``doc_id``, ``n_shingles`` and ``component_id``,
    the smallest id that can be reached over links.  Words are runs of characters
    other than ASCII white space, A-Z in lower case; a text with fewer than ``size``
    words has one shingle of them all.  Documents without text or words have none
    and are linked with nothing.  Repeated rows are linked; an empty table gives an
    empty result; other columns are ignored.

    A group of more than ``part`` shingles is split into blocks.  Each is solved with a
    few representatives of the whole group, which joins most of what belongs together.
    Then only documents outside the largest component of their group are compared with
    those of other blocks.
    """
    spark = docs.sparkSession
    folder = fresh_path(spark, "shingle-join")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    members = stored(document_sets(docs, id_col, text_col, size), "members")
    texts = docs.select(F.col(text_col).alias("text"))
    total = members.agg(F.sum("n")).first()[0] or 0
    possible = stored(possible_links(texts, total, size, threshold), "possible")
    groups = connected_components(possible)
    wanted = possible.select(F.col("a").alias("key")).distinct().join(groups, F.col("key") == F.col("node")).select("key", F.col("component").alias("group"))
    is_wanted = _member_filter(wanted)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sets, held = [], [], 0
        for key, own in _sets(batches, size):
            if is_wanted(key):
                keys.append(key)
                sets.append(own.tobytes())
                held += len(own)
            if held > 1 << 18:
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(sets, pa.binary())], names=["set", "shingles"])
                keys, sets, held = [], [], 0
        if keys:
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(sets, pa.binary())], names=["set", "shingles"])

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("key")
        return pd.DataFrame(solve_group(rows["key"].to_numpy(), [np.frombuffer(s, np.uint64) for s in rows["shingles"]], threshold),
                            columns=["a", "b"])

    def solved(placed: DataFrame) -> DataFrame:
        """Links between the documents that meet in one of their ``cells``."""
        return (
            texts.mapInArrow(send, "set long, shingles binary").join(placed, F.col("set") == F.col("key"))
            .select("key", "group", "shingles", F.explode("cells").alias("cell"))
            .groupBy("group", "cell").applyInPandas(solve, "a long, b long")
        )

    lengths = members.where("n > 0").groupBy(F.col("set").alias("key")).agg(F.first("n").alias("n"))
    sized = stored(wanted.join(lengths, "key"), "sized")
    groups = sized.groupBy(F.col("group").alias("g")).agg(F.count("*").alias("documents"), F.ceil(F.sum("n") / part).cast("int").alias("blocks"))
    placed = sized.join(groups.where("documents > 1"), F.col("group") == F.col("g"))
    block = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    everywhere = (F.col("blocks") > 1) & (F.pmod(F.xxhash64("key", F.lit("representative")), F.col("documents")) < REPRESENTATIVES)
    links = stored(solved(placed.withColumn("cells", F.when(everywhere, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(block)))), "links")
    split = placed.where("blocks > 1")
    if not split.isEmpty():
        links = links.unionByName(stored(solved(open_cells(split.select("key", "group", "n"), connected_components(links), part)), "links-between-blocks"))
    found = connected_components(links)
    smallest = members.where("n > 0").groupBy("set").agg(F.min("doc_id").alias("first"))
    named = smallest.join(found, F.col("set") == F.col("node"), "left").select("set", "first", F.coalesce("component", "set").alias("component"))
    ids = named.groupBy("component").agg(F.min("first").alias("component_id"))
    by_set = named.join(ids, "component").select(F.col("set").alias("key"), "component_id")
    return members.join(by_set, F.col("set") == F.col("key"), "left").select(
        F.col("doc_id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
