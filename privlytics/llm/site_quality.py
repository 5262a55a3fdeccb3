"""Quality of documents from their text and from the sites they come from.

A small classifier rates each document by the shape of its text.  Its ratings,
summed by host and by path below the host, say how good a site is.  Sites with
few documents say little, so each path is shrunk toward its host and each host
toward all documents; how far follows from how much sites really differ.  A
document's final rating adds what its site tells to what its text tells.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from privlytics.llm.batches import slices
from privlytics.llm.labels import labelled_texts, logistic_fit
from privlytics.llm.words import text_bytes, word_hashes
from privlytics.session import fresh_path

SYMBOLS = b"#$%&*+/<=>@[\\]^_`{|}~"
FEATURES = ("length", "upper case", "symbols", "digits", "exclamation", "word length", "repeated next word", "repeated words",
            "sentence marks")


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of :data:`FEATURES` per text; all zero for a text without words."""
    raw, offsets = text_bytes(texts)
    lengths = np.diff(offsets)
    lead = (raw & 0xC0) != 0x80

    def count(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return np.diff(total[offsets])

    upper = (raw >= 65) & (raw <= 90)
    lower = (raw >= 97) & (raw <= 122)
    words, first = word_hashes(texts)
    n = np.diff(first)
    owner = np.repeat(np.arange(len(n)), n)
    next_same = np.zeros(len(words), bool)
    next_same[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    keys = np.sort(owner.astype(np.uint64) << np.uint64(40) | words >> np.uint64(24))
    again = np.zeros(len(words), bool)
    again[1:] = keys[1:] == keys[:-1]  # sorted by text, so `owner` fits the sorted keys too
    some, per_word = np.maximum(lengths, 1), np.maximum(n, 1)
    table = np.column_stack([
        np.log1p(n), count(upper) / np.maximum(count(upper | lower), 1), count(np.isin(raw, np.frombuffer(SYMBOLS, np.uint8))) / some * 10,
        count((raw >= 48) & (raw <= 57)) / some * 10, count(raw == 33) / per_word, count(lead) / per_word / 10,
        np.bincount(owner, next_same, len(n)) / per_word, np.bincount(owner, again, len(n)) / per_word,
        count((raw == 46) | (raw == 44)) / per_word,
    ])
    return np.where(n[:, None] > 0, table, 0.0)


def _expand(x: np.ndarray) -> np.ndarray:
    """Features and their products, so that the classifier can weigh them together."""
    i, j = np.triu_indices(x.shape[1])
    return np.column_stack([x, x[:, i] * x[:, j]])


def fit_quality(docs: DataFrame, labels: DataFrame, most_texts: int = 20_000) -> np.ndarray:
    """Coefficients of the text classifier from ``labels`` (``doc_id``, ``quality`` 0 or 1).

    At most about ``most_texts`` labelled documents are used.  Without labels of both
    kinds nothing can be told apart, and every text with words gets the best rating.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            rows = text_features(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(rows), pa.list_(pa.float64())), batch.column("label")], names=["x", "label"])

    known = labelled_texts(docs, labels, "quality", most_texts).mapInArrow(features, "x array<double>, label int").toPandas()
    if known["label"].nunique() < 2:
        return np.append(30.0, np.zeros(_expand(text_features(pa.array([""]))).shape[1]))
    return logistic_fit(_expand(np.stack(known["x"])), known["label"].to_numpy())


def _logit(p: F.Column) -> F.Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def _strength(groups: DataFrame, centres: int) -> float:
    """How many documents the prior of a group is worth, by how far group means lie from their ``centre`` beyond chance.

    ``centres`` is the number of different centres.
    """
    row = groups.agg(
        F.sum(F.col("n") * F.pow(F.col("total") / F.col("n") - F.col("centre"), 2)).alias("between"),
        F.sum(F.col("squares") - 2 * F.col("centre") * F.col("total") + F.col("n") * F.pow("centre", F.lit(2))).alias("around"),
        F.sum("n").alias("n"), F.count("*").alias("groups")).first()
    spread = max(row["around"] / row["n"], 1e-9)
    real = (row["between"] - (row["groups"] - centres) * spread) / row["n"]
    return float(np.clip(spread / real if real > 0 else 1e6, 1.0, 1e6))


@dataclass(frozen=True)
class SitePrior:
    """Mean rating of all documents, and how many documents the priors of a host and of a path are worth."""
    mean: float = 0.5
    host: float = 1.0
    path: float = 1.0

    def rating(self, without: F.Column | None = None) -> F.Column:
        """Shrunk mean rating of a row of :func:`site_sums`, less one document rated ``without``."""
        gone, less = (F.lit(0), F.lit(0.0)) if without is None else (F.lit(1), without)
        host = (self.host * self.mean + F.col("host_total") - less) / (self.host + F.col("host_n") - gone)
        path = (self.path * host + F.col("total") - less) / (self.path + F.col("n") - gone)
        # A host with one path has told all it knows: its path adds no second count of the same documents.
        return F.when(F.col("n") == F.col("host_n"), host).otherwise(path)


def site_sums(rated: DataFrame) -> tuple[DataFrame, SitePrior]:
    """Number and sum of ratings per ``path`` and its ``host`` from rows (``host``, ``path``, ``rating``), and the priors.

    Paths are compared with their host, hosts with all documents.  Only sums per path
    leave the tasks, so a host with most of the documents is as cheap as any other.
    They are stored, as the ratings behind them are costly.
    """
    spark, folder = rated.sparkSession, fresh_path(rated.sparkSession, "site-ratings")
    rated.groupBy("host", "path").agg(
        F.count("*").alias("n"), F.sum("rating").alias("total"), F.sum(F.col("rating") * F.col("rating")).alias("squares")
    ).write.parquet(folder)
    paths = spark.read.parquet(folder)
    hosts = paths.groupBy("host").agg(*(F.sum(c).alias(c) for c in ("n", "total", "squares")))
    mean, count = hosts.agg(F.sum("total") / F.sum("n"), F.count("*")).first()
    of = hosts.select(F.col("host").alias("of"), F.col("n").alias("host_n"), F.col("total").alias("host_total"))
    sums = paths.join(of, F.col("host").eqNullSafe(F.col("of"))).drop("of")
    if not count:
        return sums, SitePrior()
    return sums, SitePrior(float(mean), _strength(hosts.withColumn("centre", F.lit(float(mean))), 1),
                           _strength(sums.withColumn("centre", F.col("host_total") / F.col("host_n")), count))


def rate_documents(docs: DataFrame, model: np.ndarray, site: F.Column, text_col: str = "text", into: str = "quality",
                   least: float = 0.5) -> DataFrame:
    """Add struct column ``into`` with ``text``, ``site`` and combined ``rating`` (0 to 1) and ``keep``.

    ``site`` is the address of each document; what stands before its first ``/``
    is the host, the whole is the path.  Documents without one form one site.  What a
    site tells about a document comes from its other documents alone.
    ``keep`` is true from a combined rating of ``least``.  A null or empty text, or
    one without words, is rated 0 and not kept.  Repeated rows get equal ratings
    and all other columns stay.  Texts are read twice and never shuffled.
    """

    @F.arrow_udf("double")
    def rate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [np.empty(0)]
            for part in slices(pa.RecordBatch.from_arrays([texts], names=["text"]), "text", 1 << 20):
                x = text_features(part.column("text"))
                score = 1 / (1 + np.exp(-np.clip(model[0] + _expand(x) @ model[1:], -30, 30)))
                parts.append(np.where(x[:, 0] > 0, score, 0.0))
            yield pa.array(np.concatenate(parts), pa.float64())

    address = site.cast("string")
    keys = [F.substring_index(address, "/", 1).alias("host"), address.alias("path")]
    sums, prior = site_sums(docs.select(*keys, rate(F.col(text_col)).alias("rating")))
    sites = sums.select(F.struct(F.col("path").alias("p")).alias("_site"), "n", "total", "host_n", "host_total")
    # The documents travel as one column, so none of theirs can clash with those added here.
    rated = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), F.struct(address.alias("p")).alias("at"), rate(F.col(text_col)).alias("own"))
    site_rating = prior.rating(without=F.col("own"))
    together = 1 / (1 + F.exp(-(_logit(F.col("own")) + _logit(site_rating) - _logit(F.lit(prior.mean)))))
    rating = F.when(F.col("own") > 0, together).otherwise(0.0)
    return rated.join(sites, rated["at"] == sites["_site"]).select(
        *(F.col("doc")[c].alias(c) for c in docs.columns if c != into),
        F.struct(F.col("own").alias("text"), site_rating.alias("site"), rating.alias("rating"), (rating >= least).alias("keep")).alias(into))
