"""Enrich streaming product facts with dimension attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from quayside.model import PARTITION_COLUMNS
from quayside.operators.dimensions import Dimensions
from quayside.operators.enrichment import enriched_lines
from quayside.sources.parquet import read_table_or_empty
from quayside.streaming.job import StreamingJob


class EnrichedLines(StreamingJob):
    """Appends each enriched record exactly once. The job is stateless and does not shuffle the facts.

    Spark's file sink records each batch's files in a metadata log that readers use to list the
    table, so replaying a batch after a failure does not produce duplicates.
    """

    INPUT_COLUMNS = (
        "volume_id",
        "flow",
        "year",
        "month",
        "product_code",
        "country_code",
        "fob_usd",
        "freight_usd",
        "insurance_usd",
    )
    SCHEMA = """
        volume_id bigint, flow string, year int, month int, product_code string, country_code string,
        fob_usd double, cif_usd double,
        product_name string, hs4_code string, section_code string, country_name string
    """

    def __init__(self, spark: SparkSession, root: str, dimensions: Dimensions):
        super().__init__(spark, root)
        self.dimensions = dimensions
        self.path = f"{root}/lines"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        enriched_df = enriched_lines(
            stream, self.dimensions, StructType.fromDDL(self.SCHEMA).names
        )
        return (
            enriched_df.writeStream.format("parquet")
            .partitionBy(*PARTITION_COLUMNS)
            .option("path", self.path)
        )

    def read(self) -> DataFrame:
        return read_table_or_empty(self.spark, self.path, self.SCHEMA)
