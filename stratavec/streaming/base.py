"""Shared streaming components: a file source, deduplication, and an idempotent sink that is safe to restart."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stratavec.sources.files import HadoopPath
from stratavec.sources.versioned import MergeFn, VersionedTable
from stratavec.workspace import materialize, new_temp_path, scratch_scope

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read `path`, a directory of incoming Parquet files or a single Parquet file, as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if HadoopPath(spark, path).is_file():
        # The file source only accepts directories and glob patterns.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return reader.parquet(path)


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each key, however late its duplicates arrive. With no watermark, late data is accepted.

    Streaming `dropDuplicates` shuffles every row, so each Arrow batch is deduplicated locally first; otherwise all
    duplicates of a hot key would be sent to a single task.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(~batch.select(keys).to_pandas().duplicated().to_numpy())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        keys
    )


class StreamJob(ABC):
    """Base class for a streaming query that stores its checkpoint and output tables in `folder`.

    Each micro-batch is written with its batch ID as the table version, and tables skip versions they already have.
    Writes are therefore idempotent when Spark replays a batch after a failure. Restarting with the same `folder`
    resumes from the checkpoint. If `folder` is omitted, a new one is created under the shared directory.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = folder or new_temp_path(spark, "output")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, which may be stateful."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of prepared rows to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the cumulative result of all micro-batches processed so far."""

    def table(
        self, name: str, schema: str, merge: MergeFn | None = None, *sorted_by: str
    ) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.folder}/{name}", schema, merge, sorted_by
        )

    def start(
        self, stream_df: DataFrame, **trigger_options: str | bool
    ) -> StreamingQuery:
        """Start the query, passing any `trigger_options` to `DataStreamWriter.trigger`."""
        writer = self.prepare(stream_df).writeStream.foreachBatch(self._run_batch)
        writer = writer.option("checkpointLocation", f"{self.folder}/progress")
        if trigger_options:
            writer = writer.trigger(**trigger_options)
        if self.spark.conf.get(_STATE_STORE_PROVIDER_KEY, None):
            return writer.start()
        # State grows with the graph, so keep it off-heap in RocksDB unless the session configures a provider.
        self.spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
        try:
            return writer.start()
        finally:
            self.spark.conf.unset(_STATE_STORE_PROVIDER_KEY)

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop the query, and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.result()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so stateful operators run exactly once, however many actions read it afterwards.
        with scratch_scope():
            self.apply(materialize(batch_df, reader=self.spark), batch_id)
