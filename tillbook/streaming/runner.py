"""Utilities for reading file streams and for starting and monitoring streaming queries."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillbook.session import preferring
from tillbook.sources.files import Folder

log = logging.getLogger(__name__)

RAW_FEED_SCHEMA = (
    "event_time string, user_id bigint, account_id bigint, amount string, "
    "transaction_type string, cdc_operation string, cdc_sequence_num bigint, source_system string"
)
MESSAGE_SCHEMA = "message_id bigint, sent_at timestamp, payload string"

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_POLL_SECONDS = 5


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: str = RAW_FEED_SCHEMA,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a directory of Parquet files, or a single file, as a stream."""
    # By default Spark silently skips files more than a week older than the newest file.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if Folder(spark, path).is_file():
        # The file source requires a directory or a glob, so wrap the file name in a glob pattern.
        parent, slash, name = path.rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    return reader.parquet(path)


@dataclass(frozen=True)
class Batch:
    """A micro-batch. A replay after a restart has the same ``rows``, ``number`` and ``id``."""

    rows: DataFrame
    number: int
    stream_id: str

    @property
    def id(self) -> str:
        """The batch ID, unique across streams."""
        return f"{self.stream_id}-{self.number}"

    @property
    def previous_id(self) -> str:
        """The ID of the previous batch."""
        return f"{self.stream_id}-{self.number - 1}"


@dataclass(frozen=True)
class Runner:
    """Starts streaming queries with a ``checkpoint`` location and a trigger ``interval``.

    Without an ``interval`` such as ``"1 minute"``, a query processes the available data and stops.
    """

    checkpoint: str
    interval: str | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a streaming query from a configured writer."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def for_each_batch(
        self, df: DataFrame, handler: Callable[[Batch], object]
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch's new or updated rows to ``handler``."""
        spark = df.sparkSession

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            stream_id = Folder(spark, self.checkpoint).read_marker("metadata")["id"]
            handler(Batch(batch_df, batch_number, stream_id))

        return self.start(
            df.writeStream.outputMode("update").foreachBatch(process_batch)
        )

    def for_each_update(
        self, aggregated_df: DataFrame, handler: Callable[[Batch], object]
    ) -> StreamingQuery:
        """Like :meth:`for_each_batch`, for an aggregation whose state may not fit in the heap.

        Uses the RocksDB state store unless the session already configures a provider.
        """
        # A query copies the session config on start, so the setting can be restored immediately.
        with preferring(aggregated_df.sparkSession, _STATE_STORE, _ROCKSDB):
            return self.for_each_batch(aggregated_df, handler)


def await_termination(query: StreamingQuery) -> None:
    """Wait for a query to terminate, logging each batch's observed metrics. Raises if it fails."""
    last_id, terminated = -1, False
    while not terminated:
        terminated = query.awaitTermination(_POLL_SECONDS)
        for progress in query.recentProgress:
            if progress.batchId > last_id and "addBatch" in progress.durationMs:
                last_id = progress.batchId
                metrics = {
                    name: row.asDict() for name, row in progress.observedMetrics.items()
                }
                log.info(
                    "batch %d took %d ms %s",
                    last_id,
                    progress.batchDuration,
                    metrics or "",
                )
