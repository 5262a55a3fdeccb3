"""Approximate nearest neighbours by adaptive dimension scans of probed lists.

Vectors are dealt to lists around centres; a query looks into the lists nearest
to it.  Inside a list the vectors are rotated at random and kept in blocks of
columns.  After a rotation, the distance over the first blocks estimates the
whole one, so a candidate is given up as soon as a test says that its distance
can hardly be among the nearest.  The rest get their exact distance.

Equal vectors are searched once, and of each only as many ids are kept as a
result can show, so a vector that fills a third of the table costs no more than
any other.  Long lists are split into parts that are scanned by different tasks.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS = 2048  # vectors compared with all centres at a time
COLUMNS = 16
DOUBT = 2.1  # of the test; the larger, the fewer near vectors are given up by mistake


def rotation(size: int, seed: int = 5) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return (q * np.sign(np.diag(r))).astype(np.float32)


def centres_of(sample: np.ndarray, count: int, rounds: int = 12, seed: int = 3) -> np.ndarray:
    """K-means centres of a sample, at most ``count``."""
    sample = np.unique(sample, axis=0)
    centres = sample[np.random.default_rng(seed).permutation(len(sample))[:count]]
    for _ in range(rounds):
        near = nearest_centres(sample, centres, 1)[:, 0]
        sizes = np.bincount(near, minlength=len(centres))
        sums = np.zeros(centres.shape)
        np.add.at(sums, near, sample)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres).astype(np.float32)
    return centres


def nearest_centres(vectors: np.ndarray, centres: np.ndarray, count: int) -> np.ndarray:
    """Numbers of the ``count`` centres nearest to each vector, nearest first."""
    lengths, found = (centres ** 2).sum(axis=1), []
    for start in range(0, max(len(vectors), 1), ROWS):  # distances of few vectors at a time, whatever the number of both
        far = lengths - 2 * vectors[start:start + ROWS] @ centres.T
        some = np.argpartition(far, count - 1, axis=1)[:, :count]
        found.append(np.take_along_axis(some, np.argsort(np.take_along_axis(far, some, axis=1), axis=1), axis=1))
    return np.concatenate(found)


def probes_for(sample: np.ndarray, centres: np.ndarray, count: int, recall: float) -> int:
    """How many lists a query must look into to find this share of its nearest vectors.

    Some vectors of the sample look for their nearest ones in the sample; those in
    the whole table lie nearer still, so the number errs on the safe side.
    """
    asking = sample[:256]
    lengths = (sample ** 2).sum(axis=1)
    count = min(count, len(sample) - 1)
    if count < 1:
        return 1
    near = np.empty((len(asking), count), np.int64)
    for i, vector in enumerate(asking):
        far = lengths - 2 * sample @ vector
        far[i] = np.inf
        near[i] = np.argpartition(far, count - 1)[:count]
    order = np.argsort(nearest_centres(asking, centres, len(centres)), axis=1)  # place of each list for each query
    places = np.take_along_axis(order, nearest_centres(sample, centres, 1)[:, 0][near], axis=1)
    return int(np.quantile(places, recall, method="higher")) + 1


def scan(vectors: np.ndarray, queries: np.ndarray, turn: np.ndarray, count: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query, places and exact distances of vectors that hold its ``count`` nearest ones (and ties)."""
    size = vectors.shape[1]
    blocks = [np.ascontiguousarray((vectors @ turn)[:, i:i + COLUMNS]) for i in range(0, size, COLUMNS)]
    turned = queries @ turn
    found = []
    for query, own in zip(queries.astype(np.float64), turned):
        limit, kept = np.inf, []
        for start in range(0, len(vectors), 1024):
            alive = np.arange(start, min(start + 1024, len(vectors)))
            partial = np.zeros(len(alive), np.float32)
            for i, block in enumerate(blocks):
                partial += ((block[alive] - own[i * COLUMNS:(i + 1) * COLUMNS]) ** 2).sum(axis=1)
                seen = min((i + 1) * COLUMNS, size)
                if np.isfinite(limit):
                    bound = limit * seen / size * (1 + DOUBT / math.sqrt(seen)) ** 2 if seen < size else limit * (1 + 1e-4)
                    stay = partial <= bound + 1e-6
                    alive, partial = alive[stay], partial[stay]
            exact = np.sqrt(((vectors[alive].astype(np.float64) - query) ** 2).sum(axis=1))
            kept.append((alive, exact))
            every = np.concatenate([x[1] for x in kept])
            if len(every) >= count:
                limit = float(np.partition(every, count - 1)[count - 1] ** 2)
        places, exact = (np.concatenate(x) for x in zip(*kept))
        near = exact ** 2 <= limit
        found.append((places[near], exact[near]))
    return found


def nearest_vectors(vectors: DataFrame, queries: F.Column, count: int = 10, lists: int | None = None, recall: float = 0.97,
                    part: int = 20_000, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``count`` nearest other rows found for each row that ``queries`` selects.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean
    distance in double precision, with ties to the smaller id; all others if there
    are fewer than ``count``.  Vectors that are null, zero, or hold a null or
    non-finite component take no part, nor do those of another length than most.
    Ids must be unique; an empty table gives an empty result; other columns are
    ignored.

    Every vector is indexed.  The centres alone come from a sample of at most 64
    vectors per list; there are as many lists as the root of the number of
    different vectors, 4096 at most.  A query looks into as many lists as the
    sample needs to find a share of ``recall`` of the nearest vectors.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<float>").alias("v"), queries.alias("asks")).where(
        F.exists("v", lambda x: x != 0) & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    usual = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    size = usual["n"] if usual else 1
    rows = rows.where(F.size("v") == size)

    # Of equal vectors the smallest ids are enough: one more than asked for, as a query leaves itself out.
    turn_of = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    different = (
        rows.select("id", "v").withColumn("n", turn_of).where(F.col("n") <= count + 1)
        .groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    )
    total = different.count()
    lists = lists or int(min(4096, max(1, round(math.sqrt(total)))))
    share = min(1.0, 64 * lists / max(total, 1))
    sample = different.where(F.pmod(F.xxhash64("v"), F.lit(1 << 20)) < share * (1 << 20)).select("v").toPandas()["v"]
    sample = np.stack(sample).astype(np.float32) if len(sample) else np.zeros((1, size), np.float32)
    centres = centres_of(sample, lists)
    probed = probes_for(sample, centres, count, recall)

    def near(how_many: int):
        @F.pandas_udf("array<int>")
        def lists_of(v: pd.Series) -> pd.Series:
            return pd.Series(list(nearest_centres(np.stack(v).astype(np.float32), centres, how_many).astype(np.int32)), index=v.index)
        return lists_of

    listed = different.withColumn("list", near(1)("v")[0])
    parts = listed.groupBy("list").count().select("list", F.ceil(F.col("count") / part).cast("int").alias("parts"))
    indexed = (
        listed.join(F.broadcast(parts), "list")
        .select("list", F.pmod(F.xxhash64("ids"), F.col("parts")).cast("int").alias("part"), "v", "ids")
    )
    asked = rows.where("asks").groupBy(F.col("v").alias("q")).agg(F.min("id").alias("asked"))
    probing = (
        asked.select("asked", "q", F.explode(near(probed)("q")).alias("list")).join(F.broadcast(parts), "list")
        .select("list", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "asked", "q")
    )
    turn = rotation(size)

    def search(found: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(found) and len(asking):
            held, ids = np.stack(found["v"]).astype(np.float32), found["ids"].to_numpy()
            for asked, (places, exact) in zip(asking["asked"], scan(held, np.stack(asking["q"]).astype(np.float32), turn, count + 1)):
                out += [(asked, i, d) for p, d in zip(places, exact) for i in ids[p]]
        near = pd.DataFrame(out, columns=["asked", "vec_id", "score"])
        return near.sort_values(["asked", "score", "vec_id"]).groupby("asked").head(count + 1)

    candidates = indexed.groupBy("list", "part").cogroup(probing.groupBy("list", "part")).applyInPandas(
        search, "asked long, vec_id long, score double")
    first = F.row_number().over(Window.partitionBy("asked").orderBy("score", "vec_id"))
    best = candidates.withColumn("n", first).where(F.col("n") <= count + 1).drop("n")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id")).cast("int")
    return (
        rows.where("asks").select(F.col("id").alias("query_id"), F.col("v").alias("q")).join(asked, "q").join(best, "asked")
        .where("query_id != vec_id").withColumn("rank", place).where(F.col("rank") <= count)
        .select("query_id", "rank", "vec_id", "score")
    )
