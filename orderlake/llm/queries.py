"""Corpus jobs over stored tables: each takes (spark, root), where root holds one <table>.parquet per table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import (archives, bpe, collocations, decontamination, licenses, line_dedup, passages, quality_model,
                           quality_rules, secrets, sharding, simhash)
from orderlake.session import fresh_folder
from orderlake.sources.tables import read_table

SHARDS = 24
HELD_OUT_FOLDS = 5
QUALITY_CUT = 0.3
TOKENIZER_FILE = "word_bpe_49k.json"


def _texts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents").select("doc_id", "text")


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices: one row per document and paragraph that states a licence, with its family."""
    return licenses.find_licenses(_texts(spark, root))


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Credentials per document: counts of the three basic kinds, and all places as kind:start:end."""
    found = secrets.with_secrets(_texts(spark, root))
    basic = ("assign", "access", "hex")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, basic),
                        F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(*basic))), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The chance that each document is of good quality, learned from four of five folds of the labels."""
    docs = _texts(spark, root)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT_FOLDS == 0
    labels = read_table(spark, root, "labels").where(~held_out).select("doc_id", "quality")
    scored = quality_model.with_scores(docs, quality_model.train(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= QUALITY_CUT).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents, whole or with few edits: one row per document and item."""
    return decontamination.find_benchmark_items(_texts(spark, root), read_table(spark, root, "benchmark"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id among its near-duplicates."""
    groups = simhash.near_duplicate_groups(_texts(spark, root))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Measurements, failed rules and verdict per document."""
    rows = quality_rules.ledger(_texts(spark, root)).drop("text")
    base = quality_rules.passes("base")
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       (~base).alias("base_failed"), (base & quality_rules.passes("v1")).alias("kept"), "failed_rules")


def shard_assignment(spark: SparkSession, root: str) -> DataFrame:
    """A uniform shuffle of all documents into shards whose row counts differ by one at most."""
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = _texts(spark, root).select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                                       F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = sharding.shuffle_into_shards(sized, SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long"),
                         F.lit(None).cast("int").alias("grown_shard"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token counts per document, and digests of its token ids and of the text decoded from them."""
    codec = bpe.Codec(spark, tokenizer_path())
    coded = _texts(spark, root).select("doc_id", codec.round_trip(F.col("text")).alias("coded"))
    return coded.select("doc_id", F.size("coded.ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("coded.text", 256).alias("decoded_sha256"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Writes all pages to web archives and lists the records read back from them."""
    packages = archives.write_packages(read_table(spark, root, "pages"), fresh_folder(spark, "archives"))
    return archives.read_packages(packages).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines per document, how many went because another document holds them, and a digest of the rest."""
    return line_dedup.dedup_lines(_texts(spark, root)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text"), 256).alias("kept_sha256"))


def without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words per document, how many went because an earlier document holds the passage, and a digest of the rest."""
    return passages.drop_repeated_passages(_texts(spark, root)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text"), 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words keep each other's company most."""
    return collocations.collocations(read_table(spark, root, "documents"))
