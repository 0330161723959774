"""Base class for streaming jobs: output directory, checkpointing and triggers."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quayside.runtime import session_setting


class StreamingJob(ABC):
    """Stores its output and checkpoint under ``root``, and resumes from the checkpoint on restart.

    Spark fixes the number of state partitions when a job first starts and, unlike shuffle partitions,
    never coalesces them. Set it with ``state_partitions``; the default is one per cluster core.
    """

    def __init__(
        self, spark: SparkSession, root: str, state_partitions: int | None = None
    ):
        self.spark = spark
        self.root = root
        self.progress_path = f"{root}/progress"
        self.state_partitions = (
            state_partitions or spark.sparkContext.defaultParallelism
        )

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the job's query and sink. Batch writes must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start the query in the background with a trigger such as ``processingTime="1 minute"``."""
        writer = self.writer(stream).option("checkpointLocation", self.progress_path)
        with session_setting(
            self.spark, "spark.sql.shuffle.partitions", self.state_partitions
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data available since the last checkpoint in micro-batches, then return the output."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.read()
