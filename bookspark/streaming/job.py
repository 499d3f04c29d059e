"""Query startup and stateful deduplication shared by the streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bookspark.session import temporary_defaults

# State is never evicted and would outgrow the heap, so use RocksDB with changelog checkpointing.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its micro-batch writer and a reader for the current result.

    Jobs set no watermark, because late bookings must never be dropped. Offsets and state
    are stored in ``<output>/checkpoint``, from which a stopped job resumes.
    """

    stream: DataFrame
    write_batch: Callable[[DataFrame, int], object]
    result: Callable[[], DataFrame]
    output: str

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Trigger a micro-batch every ``interval``; if unset, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.stream.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.output}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self.write_batch)
        )
        # The query copies the session config at startup, so the settings can be restored afterwards.
        with temporary_defaults(self.stream.sparkSession, STATE_SETTINGS):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the result."""
        query = self.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas an aggregation
    combines them before the shuffle. In a stream, ``current_timestamp`` is the batch timestamp,
    even on replay, so a row is new exactly when its first-seen and last-seen times are equal.
    """
    grouped = stream_df.withColumn("_seen_at", F.current_timestamp()).groupBy(
        *stream_df.columns
    )
    flagged_df = grouped.agg((F.min("_seen_at") == F.max("_seen_at")).alias("_is_new"))
    return flagged_df.filter("_is_new").drop("_is_new")
