"""Source tables stored as Parquet under one root folder, one `<name>.parquet` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.schemas import CHANGE_LOG_SCHEMA, ENTITIES, bronze_schema


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def path_status(spark: SparkSession, path: str) -> str | None:
    """"folder", "file", or None where nothing exists; any other trouble with the store raises."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = where.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(where)
    return None if not found else "folder" if found[0].isDirectory() else "file"


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern, none where nothing exists."""
    where = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = where.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(where)
    return [f.getPath().toString() for f in found or []]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_bronze(spark: SparkSession, root: str, entity: str, table: str | None = None) -> DataFrame:
    """A bronze table with its declared schema (never inferred); `table` overrides the name."""
    e = ENTITIES[entity]
    return spark.read.schema(bronze_schema(e)).parquet(table_path(root, table or e.table))


def spread_small_input(df: DataFrame) -> DataFrame:
    """Give an input with fewer splits than the cluster has cores one split per core.

    A log stored as a few large row groups scans as a few tasks, and parsing
    JSON is CPU-bound, so those tasks would leave most cores idle. A large
    input already has many more splits than cores and is left alone, so no
    shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_change_log(spark: SparkSession, root: str, name: str = "change_log") -> DataFrame:
    """The change log as a bounded batch, in the Kafka source's columns."""
    return spread_small_input(spark.read.schema(CHANGE_LOG_SCHEMA).parquet(table_path(root, name)))
