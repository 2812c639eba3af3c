"""The corpus pipeline: from raw documents to digests of their tokens, one stored table per stage.

Every stage takes (spark, docs, root) and returns the documents that it keeps, with their columns;
the last returns tokens. `root` holds the tables besides the documents, one <table>.parquet each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import bpe, decontamination, line_dedup, quality_rules, simhash
from orderlake.llm.queries import tokenizer_path
from orderlake.session import fresh_folder
from orderlake.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality_rules.ledger(docs).where(quality_rules.passes("v1")).select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the lines that an earlier document holds; `n_chars` follows the text."""
    lines = line_dedup.dedup_lines(docs)
    return lines.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, root, "benchmark")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids per document."""
    codec = bpe.Codec(spark, tokenizer_path())
    encoded = docs.select("doc_id", "lang", "source", codec.encode(F.col("text")).alias("ids"))
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs all stages on the documents under `sf_dir` and returns the last one's table."""
    folder = fresh_folder(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
