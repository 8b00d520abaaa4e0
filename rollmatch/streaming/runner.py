"""Shared streaming utilities: file sources and idempotent micro-batch processing.

No job sets a watermark, because changes and labels must be fully applied however late they arrive.
Each job stores its checkpoint alongside its tables and tags every write with its batch ID, so
replaying a batch after a restart does not write duplicates.
"""

import re
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rollmatch.sources.tables import StoredTable


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet file, or a directory of incoming Parquet files, as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source only accepts a single file if its path is a glob pattern.
    return reader.parquet(re.sub(r"(\w)/*$", r"[\1]", path))


def deduplicate_changes(changes_df: DataFrame) -> DataFrame:
    """Deduplicate redelivered changes by ``change_id``; the state store keeps one ID per change."""
    return changes_df.dropDuplicates(["change_id"])


class StreamJob(ABC):
    """Base class for jobs that stage each batch in ``landing`` and write tables to ``folder``."""

    mode = "append"

    def __init__(self, folder: str, landing: StoredTable) -> None:
        self.spark = landing.spark
        self.folder = folder
        self.landing = landing

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformation, including any stateful operators."""
        return stream_df

    def land(self, batch_df: DataFrame, batch_id: str) -> DataFrame:
        """Stage a batch, replacing the previous one, which can no longer be replayed."""
        return self.landing.ensure(batch_id, lambda: batch_df)

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: str) -> None:
        """Update the job's tables with one micro-batch of transformed rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint.

        If ``trigger_interval`` is set (e.g. "5 minutes"), the query keeps running; otherwise it
        stops after processing all available data.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.mode)
            .foreachBatch(self._handle)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the result, even if no data has ever arrived."""
        self.start(stream_df).awaitTermination()
        try:
            return self.result()
        except FileNotFoundError:
            self.store(
                self.prepare(self.spark.createDataFrame([], stream_df.schema)), "empty"
            )
            return self.result()

    def _handle(self, batch_df: DataFrame, batch_number: int) -> None:
        batch_id = f"batch{batch_number}"
        if self.landing.holds(batch_id):
            # A replayed batch is not staged again, but Spark only commits state for consumed rows.
            batch_df.write.format("noop").mode("append").save()
        self.store(batch_df, batch_id)
