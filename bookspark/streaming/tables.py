"""Parquet streaming sinks with exactly-once semantics.

Each micro-batch writes to its own ``batch=<id>`` folder. Spark replays an interrupted batch with
the same id, which overwrites that folder, so a restart neither loses nor duplicates rows.
Readers see only completely written folders.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bookspark.operators.lookup import broadcast_if_small
from bookspark.sources import files
from bookspark.sources.tables import write_parquet

# Number of change batches after which an upsert table compacts them into the affected partitions.
COMPACTION_INTERVAL = 20


@dataclass(frozen=True)
class AppendTable:
    """An append-only table with one folder per micro-batch."""

    path: str
    schema: StructType | str

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write the rows of one micro-batch."""
        write_parquet(df, f"{self.path}/batch={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the rows of all completed batches."""
        return self.read_batches(spark, self.finished_batches(spark)).drop("batch")

    def finished_batches(self, spark: SparkSession) -> list[int]:
        """Return the ids of completed batches in ascending order."""
        markers = files.glob_paths(spark, f"{self.path}/batch=*/_SUCCESS")
        return sorted(
            int(marker.split("/")[-2].removeprefix("batch=")) for marker in markers
        )

    def read_batches(self, spark: SparkSession, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch`` partition column."""
        if not batch_ids:
            return spark.createDataFrame([], self.schema).withColumn("batch", F.lit(0))
        folders = [f"{self.path}/batch={batch_id}" for batch_id in batch_ids]
        return (
            spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one current row per key. Each batch writes only changed rows.

    ``partition`` is an integer SQL expression over the keys, such as a day number. Compaction
    rewrites only the changed partitions, to ``compacted/batch=<id>/part=<number>``. A job deletes
    its own folders once they are superseded; superseded folders from earlier runs remain, unread.
    """

    batches: AppendTable
    keys: Sequence[str]
    partition: str = "0"
    _written: set[str] = field(default_factory=set, init=False, repr=False)

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Insert or replace the given rows, which must be unique by key.

        Only earlier batches are compacted or deleted. They are committed, so are never replayed.
        """
        spark = changes_df.sparkSession
        parts, recent = self._layout(spark, before=batch_id)
        active_folders = {
            *parts.values(),
            *(f"batch={active_id}" for active_id in [*recent, batch_id]),
        }
        for folder in self._written - active_folders:
            files.remove_temporary_folder(spark, f"{self.batches.path}/{folder}")
        self._written.intersection_update(active_folders)

        self.batches.write(changes_df, batch_id)
        self._written.add(f"batch={batch_id}")
        if len(recent) >= COMPACTION_INTERVAL:
            self._compact(spark, parts, recent)

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Return the latest row per key, optionally as of just before the given batch."""
        return self._newest(self._versions(spark, *self._layout(spark, before)))

    def read_keys(self, lookup_df: DataFrame, before: int) -> DataFrame:
        """Like ``read``, but only for the keys and partitions in a materialized ``lookup_df``."""
        spark = lookup_df.sparkSession
        partition_ids = self._parts_of(lookup_df)
        parts, recent = self._layout(spark, before)
        versions_df = self._versions(
            spark, {n: parts[n] for n in partition_ids & set(parts)}, recent
        )
        keys_df = broadcast_if_small(
            lookup_df.selectExpr(*(f"{key} AS _{key}" for key in self.keys))
        )
        join_condition = F.expr(" AND ".join(f"{key} <=> _{key}" for key in self.keys))
        return self._newest(versions_df.join(keys_df, join_condition, "left_semi"))

    def _layout(
        self, spark: SparkSession, before: int | None
    ) -> tuple[dict[int, str], list[int]]:
        """Return each compacted partition's folder and the batch ids since the last compaction."""
        compacted_table = AppendTable(
            f"{self.batches.path}/compacted", self.batches.schema
        )

        def get_visible_batch_ids(table: AppendTable) -> list[int]:
            return [
                n for n in table.finished_batches(spark) if before is None or n < before
            ]

        parts, last_compacted_id = {}, -1
        for last_compacted_id in get_visible_batch_ids(compacted_table):
            for path in files.glob_paths(
                spark, f"{compacted_table.path}/batch={last_compacted_id}/part=*"
            ):
                partition_id = int(path.rpartition("=")[2])
                parts[partition_id] = (
                    f"compacted/batch={last_compacted_id}/part={partition_id}"
                )
        return parts, [
            batch_id
            for batch_id in get_visible_batch_ids(self.batches)
            if batch_id > last_compacted_id
        ]

    def _versions(
        self, spark: SparkSession, parts: dict[int, str], recent: list[int]
    ) -> DataFrame:
        changes_df = self.batches.read_batches(spark, recent)
        if not parts:
            return changes_df
        reader = spark.read.schema(self.batches.schema).option(
            "recursiveFileLookup", True
        )
        compacted_df = reader.parquet(
            *(f"{self.batches.path}/{folder}" for folder in parts.values())
        )
        return changes_df.unionByName(compacted_df.withColumn("batch", F.lit(-1)))

    def _compact(
        self, spark: SparkSession, parts: dict[int, str], recent: list[int]
    ) -> None:
        partition_ids = self._parts_of(self.batches.read_batches(spark, recent))
        versions_df = self._versions(
            spark, {n: parts[n] for n in partition_ids & set(parts)}, recent
        )
        compacted_df = (
            self._newest(versions_df)
            .withColumn("part", self._part())
            .hint("rebalance", "part")
        )
        folder = f"compacted/batch={recent[-1]}"
        write_parquet(compacted_df, f"{self.batches.path}/{folder}", ["part"])
        self._written.update(
            f"{folder}/part={partition_id}" for partition_id in partition_ids
        )

    def _part(self) -> Column:
        return F.zeroifnull(F.expr(self.partition))

    def _parts_of(self, df: DataFrame) -> set[int]:
        return {
            partition_id
            for (partition_id,) in df.select(self._part()).distinct().collect()
        }

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("batch"))
        )
        return (
            versions_df.withColumn("age", version_rank)
            .filter("age = 1")
            .drop("age", "batch")
        )
