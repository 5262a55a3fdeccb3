"""The corpus operators applied to whole stored tables with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from privlytics.llm import language_id, main_text, nearest_vectors, piece_codec, piecewise_hash, shingle_join, site_quality, source_mix, token_files, tokenizer_alignment, toxicity
from privlytics.session import fresh_path
from privlytics.sources.tables import table_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The content of a vocabulary file, sent to the tasks with the operator."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def piece_codec_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """SentencePiece encoding of every document and the text decoded from it, as digests.

    One row per document: ``doc_id``, ``n_tokens`` (end id included),
    ``ids_sha256`` of the decimal ids joined by spaces, ``decoded_sha256`` of the
    decoded text, and ``spans_sha256`` of the byte offsets where the tokens end in the
    source text, joined likewise.
    """
    pieces = piece_codec.encode_pieces(
        _table(spark, data_dir, "documents"), tokenizer_file(PIECE_MODEL, tokenizer_dir), decode=True)
    return pieces.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.sha2(F.concat_ws(" ", F.col("ends").cast("array<string>")), 256).alias("spans_sha256"),
    )


def source_mix_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a training mix takes of every document.

    Sources weigh 5, 2, 1 in turn and share 150 % of all words; no document is
    taken more than twice.
    """
    return source_mix.mix_sources(_table(spark, data_dir, "documents"))


def _fold(folds: int) -> F.Column:
    """Fold of a document, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled documents of two of three folds.

    One row per document: ``doc_id``, ``held_out`` (in the third fold),
    ``lang_pred``, ``score``, ``rejected``.
    """
    docs = _table(spark, data_dir, "documents")
    models = language_id.fit_languages(docs.where(_fold(3) != 1))
    return language_id.identify_languages(docs, models).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), F.col("language.lang").alias("lang_pred"),
        "language.score", "language.rejected")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three of four folds.

    One row per document: ``doc_id``, ``held_out`` (in the fourth fold), ``score``
    and ``predicted``, 1 from a score of 0.3.
    """
    docs = _table(spark, data_dir, "documents")
    lexicon = toxicity.fit_lexicon(docs, _table(spark, data_dir, "labels").where(_fold(4) != 2))
    return toxicity.score_toxicity(docs, lexicon, into="score").select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document from its text and its source.

    One row per document: ``doc_id``, ``source``, ``text_rating``, ``site_rating``,
    ``rating`` (both together, 0 to 1) and ``keep``.
    """
    docs = _table(spark, data_dir, "documents")
    model = site_quality.fit_quality(docs, _table(spark, data_dir, "labels"))
    return site_quality.rate_documents(docs, model, F.col("source")).select(
        "doc_id", "source", F.col("quality.text").alias("text_rating"), F.col("quality.site").alias("site_rating"),
        "quality.rating", "quality.keep")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piecewise fingerprints of every document and of an edited copy, and how alike they are."""
    return piecewise_hash.compare_edited(_table(spark, data_dir, "documents"))


def token_file_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document written to binary files and read back, as checksums.

    One row per document: ``doc_id``, ``start`` (ids before it), ``n_tokens`` (with
    end id 1) and ``ids_crc32`` of its ids as little-endian 32-bit integers.
    """
    folder = fresh_path(spark, "token-files")
    files = token_files.write_token_files(
        _table(spark, data_dir, "documents"), tokenizer_file(WORD_TOKENIZER, tokenizer_dir), folder, end_id=1)
    return token_files.read_token_files(files, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other embeddings of every hundredth one."""
    return nearest_vectors.nearest_vectors(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: five-word shingles with a similarity of 0.75 or more."""
    return shingle_join.near_duplicates(_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    pages = main_text.extract_main_text(_table(spark, data_dir, "pages"), main_text.fit_text_model())
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_alignments(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How a byte-level and a piece tokenizer cut every document, measured over their aligned tokens.

    One row per document: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``,
    ``n_best``, ``count_sum`` and ``groups_sha256``; see :func:`tokenizer_alignment.align_tokenizers`.
    """
    return tokenizer_alignment.align_tokenizers(
        _table(spark, data_dir, "documents"), tokenizer_file(BYTE_TOKENIZER, tokenizer_dir), tokenizer_file(PIECE_MODEL, tokenizer_dir)
    ).documents
