"""From raw documents to token ids for training, in five stages.

Each stage takes the documents that the one before it kept, and its result is
stored before the next one starts.  Run it with::

    from corpus_pipeline import run
    run(spark, "/path/to/tables")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from privlytics.llm import language_id, piece_codec, shingle_join, site_quality, source_mix
from privlytics.llm.queries import PIECE_MODEL, tokenizer_file
from privlytics.session import fresh_path
from privlytics.sources.tables import table_path


def unused(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def one_row_each(docs: DataFrame) -> DataFrame:
    """Documents with every ``doc_id`` once; only rows with a repeated id are shuffled."""
    repeated = docs.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id")
    if repeated.isEmpty():
        return docs
    once = docs.join(repeated, "doc_id", "left_anti").select(docs.columns)
    return once.unionByName(docs.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"]))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects, with or without help of their source."""
    model = site_quality.fit_quality(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    rated = site_quality.rate_documents(docs, model, F.col("source"), into=(quality := unused(docs, "quality")))
    return rated.where(F.col(quality)["keep"]).select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those in none of the languages of the labelled documents."""
    models = language_id.fit_languages(docs)
    found = language_id.identify_languages(docs, models, into=(language := unused(docs, "language")))
    return found.where(~F.col(language)["rejected"]).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates, once if its row is repeated."""
    first = shingle_join.near_duplicates(docs).where("doc_id = component_id").select("doc_id")
    return one_row_each(docs.join(first, "doc_id", "left_semi").select(docs.columns))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its target share of words."""
    docs = one_row_each(docs)
    copies = source_mix.mix_sources(docs).where("taken > 0").select("doc_id", (F.col("taken") / F.col("size")).cast("int").alias("copies"))
    times = F.col("copies")
    return docs.select("doc_id", F.struct(*docs.columns).alias("doc")).join(copies, "doc_id").select(
        "doc", F.explode(F.sequence(F.lit(1), times))).select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the place of each token in the text."""
    return piece_codec.encode_pieces(docs, tokenizer_file(PIECE_MODEL))


STAGES = [
    ("quality", keep_good),
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the stored result of the last."""
    folder = fresh_path(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
