"""The files of the lake, and how a set of them is swapped for another.

Every writer puts its files into a folder of its own, `data/<name>/entity=.../ingest_date=.../`,
and then adds a commit `commits/<name>` that lists the files it adds and those it
replaces. A file is valid if a commit added it and none replaced it. A commit is one
small file, so readers see all changes of a writer or none, and a writer that fails
leaves the lake as it was. Live jobs, backfills, merges and erasures thus share one lake.

Live jobs may commit at any time. Jobs that replace files must run one after another.
Replaced files stay in the store until a rule of the store removes them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.session import checkpoint_root
from orderlake.sources.tables import list_paths

#: One row per file and topic partition in it; `path` is relative to the lake.
FILES = ("path string, entity string, ingest_date date, bytes long, topic string, partition int, "
         "first_offset long, last_offset long, records long, added boolean")
_PLACE = "topic string, partition int, offset long"
MERGED_BYTES = 128 << 20
REJECTS = "rejects"


def _relative_path() -> Column:
    return F.regexp_extract(F.col("_metadata.file_path"), r"(data/[^/]+/entity=[^/]+/ingest_date=[^/]+/[^/]+)$", 1)


def _partition(path: Column) -> list[Column]:
    return [F.regexp_extract(path, "/entity=([^/]+)/", 1).alias("entity"),
            F.regexp_extract(path, "/ingest_date=([^/]+)/", 1).try_cast("date").alias("ingest_date")]


class Lake:
    """A lake of JSON lines `{"topic", "partition", "offset", "record"}` per entity and ingest date."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def has(self, name: str) -> bool:
        """Whether the writer `name` has committed."""
        return bool(list_paths(self.spark, f"{self.root}/commits/{name}/_SUCCESS"))

    def files(self) -> DataFrame:
        """The valid files."""
        commits = [p.rsplit("/", 1)[0] for p in list_paths(self.spark, f"{self.root}/commits/*/_SUCCESS")]
        if not commits:
            return self.spark.createDataFrame([], FILES)
        listed = self.spark.read.schema(FILES).parquet(*commits)
        return listed.where("added").join(listed.where("not added").select("path"), "path", "left_anti")

    def read(self, record: T.DataType | None = None, entities: Sequence[str] | None = None, days: Sequence[str] | None = None,
             files: DataFrame | None = None) -> DataFrame:
        """Landed lines with columns topic, partition, offset, entity, ingest_date, record (text unless a type is given).

        Only files of the wanted entities and days are opened; their names go through the driver.
        """
        schema = T.StructType([T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
                               T.StructField("offset", T.LongType()), T.StructField("record", record or T.StringType())])
        paths = self._paths(files if files is not None else self.files(), entities, days)
        lines = self.spark.read.schema(schema).json(paths) if paths else None
        if lines is None:
            empty = T.StructType([*schema.fields[:3], T.StructField("entity", T.StringType()), T.StructField("ingest_date", T.DateType()), schema.fields[3]])
            return self.spark.createDataFrame([], empty)
        return lines.select("topic", "partition", "offset", *_partition(_relative_path()), "record")

    def _paths(self, files: DataFrame, entities: Sequence[str] | None = None, days: Sequence[str] | None = None) -> list[str]:
        if entities is not None:
            files = files.where(F.col("entity").isin(list(entities)))
        if days is not None:
            files = files.where(F.col("ingest_date").isin([F.lit(d).cast("date") for d in days]))
        return [f"{self.root}/{r['path']}" for r in files.select("path").distinct().collect()]

    def lines(self, files: DataFrame) -> DataFrame:
        """The stored lines as they are, with `path`, entity and ingest_date."""
        paths = self._paths(files)
        if not paths:
            return self.spark.createDataFrame([], "value string, path string, entity string, ingest_date date")
        return self.spark.read.text(paths).select("value", _relative_path().alias("path")).select("*", *_partition(F.col("path")))

    def write(self, rows: DataFrame, name: str) -> None:
        """Stores rows (topic, partition, offset, record, entity, ingest_date) under a name, not yet valid."""
        rows.write.mode("overwrite").partitionBy("entity", "ingest_date").json(f"{self.root}/data/{name}")

    def written(self, name: str) -> DataFrame:
        """Topic, partition, offset, entity and ingest_date of what is stored under a name."""
        folder = f"{self.root}/data/{name}"
        if not list_paths(self.spark, f"{folder}/entity=*"):
            return self.spark.createDataFrame([], f"{_PLACE}, path string, bytes long, entity string, ingest_date date")
        stored = self.spark.read.schema(_PLACE).json(folder).select(
            "topic", "partition", "offset", _relative_path().alias("path"), F.col("_metadata.file_size").alias("bytes"))
        return stored.select("*", *_partition(F.col("path")))

    def write_lines(self, lines: DataFrame, name: str) -> None:
        """Stores lines (value, entity, ingest_date) under a name, not yet valid."""
        lines.select("value", "entity", "ingest_date").write.mode("overwrite").partitionBy("entity", "ingest_date").text(f"{self.root}/data/{name}")

    def commit(self, name: str, written: Sequence[str], replaced: DataFrame | None = None) -> None:
        """Makes the files stored under the names `written` valid and those in `replaced` (path) invalid, at once."""
        entries = self.spark.createDataFrame([], FILES)
        for stored in map(self.written, written):
            entries = entries.unionByName(
                stored.groupBy("path", "entity", "ingest_date", "bytes", "topic", "partition")
                .agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.count(F.lit(1)).alias("records"))
                .withColumn("added", F.lit(True)))
        if replaced is not None:
            entries = entries.unionByName(replaced.select("path", F.lit(False).alias("added")).distinct(), allowMissingColumns=True)
        entries.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/commits/{name}")

    def rewrite_without(self, files: DataFrame, mark: Callable[[DataFrame], DataFrame], name: str) -> DataFrame:
        """Stores under `name` what stays of those files that hold lines to remove, and returns these files (path).

        `mark` adds the column `gone` to a table of lines. Files without such lines are not written again.
        """
        checkpoint_root(self.spark)
        hit = mark(self.lines(files)).where("gone").select("path").distinct().checkpoint()
        self.write_lines(mark(self.lines(hit)).where("not gone"), name)
        return hit

    def rewrite_without_messages(self, files: DataFrame, places: DataFrame, name: str) -> DataFrame:
        """`rewrite_without` for the messages at `places` (topic, partition, offset; each once).

        Only files whose offsets overlap with those of the messages are searched.
        """
        keys = ["topic", "partition", "offset"]
        spans = places.groupBy("topic", "partition").agg(F.min("offset").alias("low"), F.max("offset").alias("high"))
        near = files.join(spans, ["topic", "partition"]).where("first_offset <= high and last_offset >= low")

        def mark(lines: DataFrame) -> DataFrame:
            at = lines.select("*", F.from_json("value", _PLACE).alias("at")).select(*lines.columns, "at.*")
            found = at.join(places.select(*keys, F.lit(True).alias("hit")), keys, "left")
            return found.select(*lines.columns, F.coalesce("hit", F.lit(False)).alias("gone"))

        return self.rewrite_without(near, mark, name)

    def merge_small_files(self, name: str, merged_bytes: int = MERGED_BYTES) -> DataFrame:
        """Merges the files of each entity and ingest date into one per started `merged_bytes`, line by line as they are.

        Returns entity, ingest_date, records, files_before and files_after for every partition that holds records.
        Partitions that have no more files than that already are left alone. Files are packed in order of their offsets.
        """
        checkpoint_root(self.spark)
        keys = ["entity", "ingest_date"]
        files = (self.files().groupBy("path", *keys, "bytes").agg(F.min(F.struct("topic", "partition", "first_offset")).alias("start"),
                                                                  F.sum("records").alias("records")).checkpoint())
        state = files.groupBy(*keys).agg(F.sum("records").alias("records"), F.count(F.lit(1)).alias("files_before"), F.sum("bytes").alias("total"))
        crowded = state.where(F.col("files_before") > F.ceil(F.col("total") / merged_bytes)).select(*keys)
        before = F.sum("bytes").over(Window.partitionBy(*keys).orderBy("start", "path").rowsBetween(Window.unboundedPreceding, -1))
        small = (files.join(crowded, keys, "left_semi")
                 .select("path", F.floor(F.coalesce(before, F.lit(0)) / merged_bytes).alias("slot")).checkpoint())
        if not small.isEmpty():
            packed = self.lines(small).join(small, "path").repartition(*keys, "slot")
            self.write_lines(packed, name)
            self.commit(name, [name], small)
        after = self.files().groupBy(*keys).agg(F.countDistinct("path").alias("files_after"))
        return state.join(after, keys).select(*keys, "records", "files_before", "files_after")
