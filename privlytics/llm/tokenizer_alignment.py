"""How two tokenizers cut the same texts: aligned groups of tokens, and which tokens stand for each other.

Corpora are full of copies, so texts are shuffled by their whole content first:
every distinct text is tokenised and aligned once, its token pairs count as often
as it occurs, and the measures are joined back to the documents.

Both tokenizers cover the same bytes.  Where both have a border, a group ends.
Between two neighbouring borders of any kind lies exactly one token of each side,
so these pieces are the links, one for every pair of tokens that overlap.

Links are counted in slices of a few megabytes of text.  A slice keeps its distinct
pairs once and its texts refer to them by number, so what is shuffled to look up
corpus-wide counts grows with the distinct pairs of slices, not with the tokens.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from privlytics.llm.batches import list_array, slices
from privlytics.llm.byte_signs import byte_signs
from privlytics.session import fresh_path

# How byte-level BPE files with the usual "ByteLevel" rule split a text before merging.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WIDE_SPACE = re.compile(r"\s{2000}")  # the quick encoder fails on very long white space
SLICE_BYTES = 4 << 20


class ByteLevelTokenizer:
    """A byte-level BPE tokenizer file, with special tokens' strings taken as plain text.

    The ids are those of the tokenizers library.  Texts without very long white space
    are encoded by a quicker library from the same vocabulary.
    """

    def __init__(self, file: bytes):
        rules = json.loads(file)
        split = rules["pre_tokenizer"] or {}
        if rules["normalizer"] or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True):
            raise ValueError("only byte-level tokenizers with the usual split and no normalizer are supported")
        special = {t["id"] for t in rules["added_tokens"]}
        signs = byte_signs()
        ranks = {bytes(signs[c] for c in token): i for token, i in rules["model"]["vocab"].items() if i not in special}
        self.quick = tiktoken.Encoding("byte_level", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.file = file
        self.token_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.token_bytes[i] = token

    @cached_property
    def library(self) -> Tokenizer:
        library = Tokenizer.from_str(self.file.decode())
        library.encode_special_tokens = True
        return library

    def ids(self, text: str) -> list[int]:
        if WIDE_SPACE.search(text):
            return self.library.encode(text, add_special_tokens=False).ids
        return self.quick.encode_ordinary(text)


class Aligner:
    """Aligns a byte-level tokenizer (A) with a SentencePiece model (B)."""

    def __init__(self, byte_tokenizer: bytes, piece_model: bytes):
        self.a = ByteLevelTokenizer(byte_tokenizer)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.lengths = [np.array([len(t) for t in x], np.int64) for x in (self.a.token_bytes, self.b_bytes)]
        # Each id as text with the sign after it, first for tokens inside a group, then for the last one of its side.
        self.written = [np.array([f"{i}{sign}" for sign in signs for i in range(len(x))], object)
                        for x, signs in ((self.lengths[0], ",|"), (self.lengths[1], ",;"))]

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of a space and ``text`` on both sides; none if one side does not give these bytes back."""
        whole = " " + text
        a, b = self.a.ids(whole), self.b.encode(text)
        data = whole.encode()
        if b"".join([self.a.token_bytes[i] for i in a]) != data or b"".join([self.b_bytes[i] for i in b]) != data:
            return None
        return np.array(a, np.int64), np.array(b, np.int64)

    def align(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, int, str]:
        """The links as ``a << 32 | b`` in order, the number of groups, and the groups as text."""
        ends_a, ends_b = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        borders = np.union1d(ends_a, ends_b)
        links = a[np.searchsorted(ends_a, borders)] << 32 | b[np.searchsorted(ends_b, borders)]
        common = np.intersect1d(ends_a, ends_b, assume_unique=True)
        until_a, until_b = np.searchsorted(ends_a, common) + 1, np.searchsorted(ends_b, common) + 1  # tokens up to each group's end
        last_a, last_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
        last_a[until_a - 1] = last_b[until_b - 1] = True
        order = np.empty(len(a) + len(b), object)
        order[np.arange(len(a)) + np.append(0, until_b)[np.searchsorted(common, ends_a)]] = self.written[0][a + last_a * len(self.lengths[0])]
        order[np.arange(len(b)) + until_a[np.searchsorted(common, ends_b)]] = self.written[1][b + last_b * len(self.lengths[1])]
        return links, len(common), "".join(order.tolist())[:-1]


@lru_cache(maxsize=2)
def _aligner(byte_tokenizer: bytes, piece_model: bytes) -> Aligner:
    return Aligner(byte_tokenizer, piece_model)


@dataclass(frozen=True)
class Alignment:
    """``documents``: measures of each document.  ``pairs``: ``a``, ``b`` and ``links``, how often they overlap in the corpus."""
    documents: DataFrame
    pairs: DataFrame


TEXT_COLUMNS = "key binary, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, groups string, links array<int>"


def align_tokenizers(docs: DataFrame, byte_tokenizer: bytes, piece_model: bytes, with_groups: bool = False,
                     id_col: str = "doc_id", text_col: str = "text") -> Alignment:
    """Align the tokens of a byte-level tokenizer (A) and a SentencePiece model (B) over all texts.

    A cuts a space and the text, B the text, to which it adds that space itself.
    The documents' measures are ``id_col``, the numbers of tokens ``n_a`` and ``n_b``,
    of groups and of links, ``n_best`` (links to the A token that their B token meets
    most often in the corpus, ties included), ``count_sum`` (over the links, how often
    their pair is linked in the corpus), ``groups_sha256`` and, if ``with_groups``,
    ``groups``: ids as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts that one side does not give back byte by byte,
    have no tokens: all numbers are 0 and the groups ''.  Repeated rows each get
    their measures and count in the pairs.  Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    key = F.unhex(F.sha2("text", 256))
    distinct = docs.where("text != ''").groupBy("text").agg(F.count(F.lit(1)).alias("copies")).select(key.alias("key"), "text", "copies")
    schema = f"slice string, {TEXT_COLUMNS}, pairs array<long>, counts array<long>"

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_tokenizer, piece_model)
        for batch in (part for whole in batches for part in slices(whole, "text", SLICE_BYTES)):
            rows, links = [], []
            for text in batch.column("text").to_pylist():
                tokens = aligner.tokens(text)
                if tokens is None:
                    rows.append((0, 0, 0, 0, "", ""))
                    links.append(np.empty(0, np.int64))
                    continue
                own, n_groups, groups = aligner.align(*tokens)
                rows.append((len(tokens[0]), len(tokens[1]), n_groups, len(own), hashlib.sha256(groups.encode()).hexdigest(),
                             groups if with_groups else None))
                links.append(own)
            sizes = np.array([len(x) for x in links])
            pairs, numbers = np.unique(np.concatenate(links), return_inverse=True)
            copies = np.repeat(batch.column("copies").to_numpy(), sizes)
            counts = np.bincount(numbers, copies, len(pairs)).astype(np.int64)
            name, n = uuid.uuid4().hex, len(rows)
            measures = [pa.array(x, t) for x, t in zip(zip(*rows), [pa.int64()] * 4 + [pa.string()] * 2)]
            own = list_array(np.split(numbers.astype(np.int32), np.cumsum(sizes)[:-1]), pa.int32())
            none = pa.nulls(n, pa.list_(pa.int64()))
            names = [f.split()[0] for f in schema.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array([name] * n), batch.column("key"), *measures, own, none, none], names=names)
            blank = [pa.nulls(1, x.type) for x in (batch.column("key"), *measures, own)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([name]), *blank, list_array([pairs], pa.int64()), list_array([counts], pa.int64())], names=names)

    # Written once: slices are named at random, and nothing is tokenised again when an executor is lost later.
    folder = fresh_path(spark, "token-alignment")
    distinct.mapInArrow(align, schema).write.parquet(folder)
    texts = spark.read.parquet(folder).where("key is not null").drop("pairs", "counts")
    held = spark.read.parquet(folder).where("pairs is not null")

    pair_counts = held.select(F.explode(F.arrays_zip("pairs", "counts")).alias("p")).groupBy(F.col("p.pairs").alias("pair")).agg(
        F.sum("p.counts").alias("total"))
    b = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))
    ranked = pair_counts.withColumn("best", F.col("total") == F.max("total").over(Window.partitionBy(b)))
    looked_up = held.select("slice", F.posexplode("pairs").alias("number", "pair")).join(ranked, "pair").select(
        "slice", "number", "total", "best")

    def measure(texts: pa.Table, pairs: pa.Table) -> pa.Table:
        order = np.argsort(pairs["number"].to_numpy())
        links = texts["links"].combine_chunks()
        numbers, borders = links.values.to_numpy(), links.offsets.to_numpy()
        sums = []
        for name in ("best", "total"):
            values = pairs[name].to_numpy()[order].astype(np.int64)
            running = np.append(0, np.cumsum(values[numbers])) if len(numbers) else np.zeros(1, np.int64)
            sums.append(pa.array(running[borders[1:]] - running[borders[:-1]]))
        return texts.drop(["slice", "links"]).append_column("n_best", sums[0]).append_column("count_sum", sums[1])

    measured = texts.groupBy("slice").cogroup(looked_up.groupBy("slice")).applyInArrow(
        measure, TEXT_COLUMNS.removesuffix(", links array<int>") + ", n_best long, count_sum long")
    joined = docs.select("id", key.alias("key")).join(measured, "key", "left")
    numbers = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")]
    shown = ["groups_sha256", "groups"] if with_groups else ["groups_sha256"]
    documents = joined.select(F.col("id").alias(id_col), *numbers, *[F.coalesce(c, F.lit("")).alias(c) for c in shown])
    return Alignment(documents, pair_counts.select(F.shiftright("pair", 32).cast("int").alias("a"), b.cast("int").alias("b"),
                                                   F.col("total").alias("links")))
