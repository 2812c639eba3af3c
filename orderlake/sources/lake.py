"""Reading landed lake records back with declared types.

The schema per entity is declared, never inferred: every record field is read
as text (a JSON number or boolean arrives as its literal text) and converted
with total functions, so a bad value becomes null instead of failing or
corrupting the row. Fields absent from a record are null; fields not declared
(such as a column added at the source later) are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions.text import integer_text
from orderlake.schemas import AUDIT_COLUMNS, ENTITIES
from orderlake.sources.lake_files import Lake

LINEAGE = ("op", "db", "schema", "table_name", "_ingest_date")


def record_schema(entity: str) -> T.StructType:
    e = ENTITIES[entity]
    return T.StructType([T.StructField(c, T.StringType()) for c in LINEAGE + AUDIT_COLUMNS + e.business_columns])


def _boolean(c: Column) -> Column:
    return F.when(c == "true", F.lit(True)).when(c == "false", F.lit(False))


def typed_record_columns(entity: str, rec: str = "r") -> list[Column]:
    e = ENTITIES[entity]
    def f(c: str) -> Column:
        return F.col(f"{rec}.{c}")
    cols = [f(c).alias(c) for c in ("op", "db", "schema", "table_name")]
    cols += [f("_ingest_date").try_cast("date").alias("_ingest_date"),
             f("_op_type").alias("_op_type"),
             _boolean(f("_is_deleted")).alias("_is_deleted"),
             f("_source_system").alias("_source_system"),
             f("_topic_name").alias("_topic_name"),
             F.timestamp_micros(integer_text(f("_ingestion_time"))).alias("_ingestion_time"),
             F.date_from_unix_date(integer_text(f("_load_date")).try_cast("int")).alias("_load_date"),
             f("_row_hash").alias("_row_hash")]
    for c in e.business_columns:
        if c in e.integer_columns:
            cols.append(integer_text(f(c)).alias(c))
        elif c in e.date_columns:
            cols.append(f(c).try_cast("date").alias(c))
        elif c in e.timestamp_columns:
            cols.append(f(c).try_cast("timestamp_ntz").alias(c))
        else:
            cols.append(f(c).alias(c))
    return cols


def read_typed_lake(spark: SparkSession, lake_path: str, entity: str) -> DataFrame:
    """One typed row per landed record of `entity`; only that entity's files are read."""
    lines = Lake(spark, lake_path).read(record_schema(entity), [entity])
    return lines.select(*typed_record_columns(entity, "record"))
