"""Hard negatives for contrastive training: rows of another label that score high, but below the positive.

Anchors are clustered by direction.  The angle between a row and a cluster's centre,
less the widest angle of the cluster's members, bounds what the row can score with
any member.  So the rows are sorted by this bound once for each cluster, and every
member walks that list until the bound of what follows cannot enter its result.
The result is exact.

The rows are dealt to parts of bounded size, each of which is sent once to each
block of anchors, and anchors to every part.  A part returns at most the wanted
rows for each anchor, and these are merged.  No group grows with the table, however
often a label, a vector or a source occurs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from privlytics.llm.nearest_vectors import centres_of, nearest_centres
from privlytics.session import fresh_path

STEP = 2048  # rows of a list that are scored at once
SLACK = 1e-9  # for rounding in the bound, relative


def directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of length 1 (zero vectors stay) and the lengths."""
    lengths = np.sqrt((vectors ** 2).sum(axis=1))
    return vectors / np.where(lengths > 0, lengths, 1)[:, None], lengths


def upper_bounds(vectors: np.ndarray, members: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """The most that each vector can score with a member, for members of length 1."""
    own, lengths = directions(vectors)
    widest = np.arccos(np.clip(directions(members)[0] @ centre, -1, 1)).max()
    angles = np.arccos(np.clip(own @ centre, -1, 1))
    return lengths * np.cos(np.clip(angles - widest, 0, None))


def walk(rows: dict[str, np.ndarray], bounds: np.ndarray, members: dict[str, np.ndarray], count: int, same_label: bool) -> list[np.ndarray]:
    """The best rows of a list for each member: member number, row number and score.

    ``bounds`` falls along the list.  A row fits if its label is (or is not) the
    member's, its score lies between the member's ``low`` and ``high``, and it is not
    the member itself.  Equal scores go to the smaller id.
    """
    lengths = directions(members["v"])[1]
    best = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
    needed = members["low"].copy()  # what a row must score to enter the result
    alive = np.arange(len(needed))
    for start in range(0, len(bounds), STEP):
        most = bounds[start] * lengths[alive]
        alive = alive[most + SLACK * np.abs(most) >= needed[alive]]
        if not len(alive):
            break
        here = slice(start, start + STEP)
        # Members of one anchor share its vector and so its scores.
        _, first, again = np.unique(members["id"][alive], return_index=True, return_inverse=True)
        scores = (members["v"][alive[first]] @ rows["v"][here].T)[again]
        fits = (members["label"][alive, None] == rows["label"][None, here]) == same_label
        fits &= (members["id"][alive, None] != rows["id"][None, here]) & (scores <= members["high"][alive, None])
        scores = np.where(fits, scores, -np.inf)
        limit = needed[alive]
        if scores.shape[1] > count:
            limit = np.maximum(limit, np.partition(scores, -count, axis=1)[:, -count])
        asking, found = np.nonzero((scores >= limit[:, None]) & fits)
        merged = [np.append(x, y) for x, y in zip(best, (alive[asking], found + start, scores[asking, found]))]
        order = np.lexsort((rows["id"][merged[1]], -merged[2], merged[0]))
        merged = [x[order] for x in merged]
        first = np.searchsorted(merged[0], merged[0])
        place = np.arange(len(first)) - first
        best = [x[place < count] for x in merged]
        full = merged[0][place == count - 1]
        needed[full] = np.maximum(needed[full], merged[2][place == count - 1])
    return best


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    held = column.combine_chunks()
    return held.flatten().to_numpy().reshape(len(held), -1)


def search_lists(rows: DataFrame, members: DataFrame, centres: np.ndarray, count: int, same_label: bool, parts: int, blocks: int) -> DataFrame:
    """The ``count`` best fitting ``rows`` (``id``, ``label``, ``v``) for each row of ``members``.

    A member has the ``id``, ``label`` and ``v`` of an anchor, a number ``positive`` that tells
    members of one anchor apart, and the limits ``low`` and ``high`` of a score.  Returns ``id``,
    ``positive``, ``found``, ``score`` and ``place`` from 1.
    """

    def search(held: pa.Table, asking: pa.Table) -> pa.Table:
        out = [[], [], [], []]
        if held.num_rows and asking.num_rows:
            own = {"id": held["id"].to_numpy(), "label": held["label"].to_numpy(), "v": _matrix(held["v"])}
            every = {n: asking[n].to_numpy() for n in ("id", "positive", "label", "low", "high")} | {"v": _matrix(asking["v"])}
            near = nearest_centres(directions(every["v"])[0].astype(np.float32), centres, 1)[:, 0]
            for cluster in np.unique(near):
                members = {n: x[near == cluster] for n, x in every.items()}
                bounds = upper_bounds(own["v"], members["v"], centres[cluster].astype(np.float64))
                order = np.argsort(-bounds, kind="stable")
                sorted_rows = {n: x[order] for n, x in own.items()}
                for start in range(0, len(members["id"]), STEP):  # keeps the scores of a step small
                    some = {n: x[start:start + STEP] for n, x in members.items()}
                    who, which, scores = walk(sorted_rows, bounds[order], some, count, same_label)
                    for x, y in zip(out, (some["id"][who], some["positive"][who], sorted_rows["id"][which], scores)):
                        x.append(y)
        types = [pa.int64()] * 3 + [pa.float64()]
        return pa.table({n: pa.array(np.concatenate(x) if x else [], t) for n, x, t in zip(("id", "positive", "found", "score"), out, types)})

    def dealt(df: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_count)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(other_count - 1)))).groupBy("part", "block")

    members = members.select(*[F.col(c).alias(c) for c in members.columns])  # both sides may come from one table
    found = dealt(rows, "part", parts, "block", blocks).cogroup(dealt(members, "block", blocks, "part", parts)).applyInArrow(
        search, "id long, positive long, found long, score double")
    place = F.row_number().over(Window.partitionBy("id", "positive").orderBy(F.desc("score"), "found"))
    return found.withColumn("place", place).where(F.col("place") <= count)


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, lowest: int = 30, highest: int = 90,
                        part: int = 8_000_000, clusters: int = 64, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label") -> DataFrame:
    """For each anchor and each of its positives, the rows of other labels that are hardest to tell from the positive.

    ``anchors`` selects the rows that ask.  An anchor's positives are its ``positives``
    best other rows of its label.  A positive's negatives are the ``negatives`` best rows
    of other labels that score between ``lowest`` and ``highest`` percent of the
    positive.  A score is the inner product with the anchor, in double precision (exact
    for vectors of whole numbers while sums stay below 2 ** 53); equal scores go to the
    smaller id.  Fewer are returned where fewer exist.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows with a null label, a null vector, or
    a null or non-finite component take no part, nor do vectors of another length than
    most.  Ids must be unique, labels whole numbers; an empty table gives an empty
    result, and other columns are ignored.

    Parts and blocks hold about ``part`` numbers each.  The cluster centres come from a sample of at most about 64 anchors per cluster; they
    decide how early a walk ends, not what it finds.
    """
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                          F.col(vector_col).cast("array<double>").alias("v"), anchors.alias("asks")).where("label is not null and v is not null").where(finite)
    sizes = rows.groupBy(F.size("v").alias("size")).agg(F.count(F.lit(1)).alias("rows"), F.count_if("asks").alias("anchors"))
    usual = sizes.orderBy(F.desc("rows"), "size").first()
    size, total, asking = (usual["size"], usual["rows"], usual["anchors"]) if usual else (1, 0, 0)
    rows = rows.where(F.size("v") == size)
    asked = rows.where("asks").select("id", "label", "v")

    clusters = max(1, min(clusters, math.isqrt(asking)))
    share = min(1.0, 64 * clusters / max(asking, 1))
    sample = asked.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20)).select("v").toArrow()
    centres = np.zeros((1, size), np.float32)
    if sample.num_rows:
        centres = directions(centres_of(directions(_matrix(sample["v"]))[0].astype(np.float32), clusters).astype(np.float64))[0].astype(np.float32)

    # Small tables are still dealt to every core; beyond that, parts and blocks have a fixed size.
    most = max(1, part // max(size, 1))
    parts = max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(total / most))
    blocks = max(1, math.ceil(asking * positives / most))
    held = rows.select("id", "label", "v")

    any_score = [F.lit(0).cast("long").alias("positive"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")]
    best = search_lists(held, asked.select("id", "label", "v", *any_score), centres, positives, True, parts, blocks).select(
        "id", F.col("found").alias("positive"), F.col("score").alias("positive_score"))
    folder = fresh_path(rows.sparkSession, "positives")  # few rows, used twice below
    best.write.parquet(folder)
    best = rows.sparkSession.read.parquet(folder)
    limits = [(F.col("positive_score") * share / 100).alias(name) for name, share in (("low", lowest), ("high", highest))]
    mined = search_lists(held, asked.join(best, "id").select("id", "positive", "label", "v", *limits), centres, negatives, False, parts, blocks)
    return mined.join(best, ["id", "positive"]).select(
        F.col("id").alias("anchor_id"), F.col("positive").alias("positive_id"), F.col("place").alias("rank"),
        F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
