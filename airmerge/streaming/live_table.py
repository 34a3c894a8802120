"""The file source and upsert sink shared by all streaming jobs."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airmerge.session import SHUFFLE_PARTITIONS, get_task_count
from airmerge.sources.output import OutputFolder
from airmerge.sources.schemas import RAW_TABLES
from airmerge.sources.storage import Location

log = logging.getLogger(__name__)

# State store defaults, applied unless already set in the session.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Maximum input size per micro-batch when processing a backlog.
MAX_BATCH_BYTES = 64 * 1024**3

_STREAM_START_LOCK = Lock()


class Inbox:
    """A landing directory that completed Parquet files are moved into, organized by raw table."""

    def __init__(self, folder: Location):
        self.folder = folder

    def location(self, table_name: str) -> Location:
        """Return a table's landing directory, creating it if needed."""
        return (self.folder / table_name).make_folder()

    def stream(self, table_name: str) -> DataFrame:
        """Stream a table's incoming files exactly once, using its declared schema."""
        reader = self.folder.spark.readStream.schema(RAW_TABLES[table_name])
        reader = reader.options(
            recursiveFileLookup=True, maxBytesPerTrigger=MAX_BATCH_BYTES
        )
        return reader.parquet(self.location(table_name).path)


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults so that a query inherits them at startup."""
    defaults = {**STATE_SETTINGS, SHUFFLE_PARTITIONS: get_task_count(spark)}
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class LiveTable:
    """A table that a stream upserts into by ``keys``, with exactly-once semantics.

    Each micro-batch of ``stream`` contains new or updated rows. If it needs further processing,
    ``to_changes`` builds a change set from the batch and this table, and ``schema`` declares the
    table's columns. The batch ID is committed atomically with the changes, so a batch that Spark
    retries after a failure is not applied twice.
    """

    def __init__(
        self,
        output: OutputFolder,
        name: str,
        stream: DataFrame,
        keys: Sequence[str],
        to_changes: Callable[
            [DataFrame, LiveTable], DataFrame
        ] = lambda batch_df, table: batch_df,
        schema: str | None = None,
    ):
        self.name = name
        self.saved = output.table(name)
        self.checkpoint = output.location / name / "_checkpoint"
        self.stream = stream
        self.keys = keys
        self.to_changes = to_changes
        self.schema = schema or stream.schema

    def start(self, **trigger_options) -> StreamingQuery:
        """Start the streaming query, or resume it from its checkpoint."""
        writer = self.stream.writeStream.outputMode("update").foreachBatch(self._apply)
        with _STREAM_START_LOCK, _state_defaults(self.stream.sparkSession):
            return writer.trigger(**trigger_options).start(
                checkpointLocation=self.checkpoint.path
            )

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        self.start(availableNow=True).awaitTermination()

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self.saved.read_or_empty(self.schema)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        commit_metadata = {"batch": batch_id}
        if self.saved.note() == commit_metadata:
            # An already committed batch must still be evaluated for the state store to advance.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.saved.upsert(
                self.to_changes(batch_df, self), self.keys, commit_metadata, defer=True
            )
            log.info("saved batch %d of %s", batch_id, self.name)
