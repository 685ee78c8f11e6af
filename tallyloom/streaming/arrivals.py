"""Streaming source for Parquet files arriving in a landing directory."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyloom.execution import materialize
from tallyloom.sources.tables import StagedTable


@dataclass(frozen=True)
class FileStreamConfig:
    """File stream settings, including the landing directory and the checkpoint location used to resume on restart.

    Without a trigger ``interval`` such as ``"5 minutes"``, the stream processes all available files and then stops.
    """

    folder: str
    progress_dir: str
    files_per_batch: int = 1000
    interval: str | None = None

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        return (
            spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", self.files_per_batch)
            .parquet(self.folder)
        )

    def start(
        self,
        stream_df: DataFrame,
        mode: str,
        on_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Run ``on_batch`` on each micro-batch. It must be idempotent, as a restart may replay the last batch."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode(mode).option(
            "checkpointLocation", self.progress_dir
        )
        return writer.foreachBatch(on_batch).trigger(**trigger).start()

    def start_upserts(
        self, totals_df: DataFrame, table: StagedTable, keys: Sequence[str]
    ) -> StreamingQuery:
        """Upsert a streaming aggregate into ``table``. Rows hold running totals, so replaying a batch is idempotent."""
        return self.start(
            totals_df,
            "update",
            lambda batch_df, _: table.upsert(materialize(batch_df), keys),
        )
