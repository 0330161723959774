"""Running totals over streaming product facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from quayside.functions.measures import record_count, sum_measures, trucks
from quayside.operators.customs import top_products_by_weight
from quayside.runtime import broadcast_if_small
from quayside.sources.parquet import read_table
from quayside.sources.versioned import KeyedTable
from quayside.streaming.job import StreamingJob


class MonthlyTotals(StreamingJob):
    """Maintains totals per flow, month and partner country. Each batch upserts only the changed totals."""

    KEY = ("flow", "year", "month", "country_code")
    INPUT_COLUMNS = (*KEY, "fob_usd", "net_kg")
    SCHEMA = """
        flow string, year int, month int, country_code string,
        n_records bigint, fob_usd double, net_kg double
    """

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.root}/totals", self.SCHEMA, self.KEY)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        totals_df = stream.groupBy(*self.KEY).agg(
            record_count(), *sum_measures("fob_usd", "net_kg")
        )
        return totals_df.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: self.table.upsert(batch_df)
        )

    def read(self) -> DataFrame:
        return self.table.read()


class CustomsTopProducts(StreamingJob):
    """Maintains the top products by net weight per customs office, flow and year.

    Each batch re-ranks only the groups it updated. Totals are kept for all products, so a product
    that re-enters the top N is ranked on its full cumulative weight.
    """

    BOARD = ("customs_code", "flow", "year")
    BOARD_SIZE = 10
    INPUT_COLUMNS = (*BOARD, "product_code", "net_kg")
    SCHEMA = """
        customs_code string, flow string, year int,
        rank bigint, product_code string, net_kg double, trucks double
    """

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.root}/board", self.SCHEMA, [*self.BOARD, "rank"]
        )

    @property
    def weights(self) -> KeyedTable:
        schema = "customs_code string, flow string, year int, product_code string, net_kg double"
        return KeyedTable(
            self.spark, f"{self.root}/weights", schema, [*self.BOARD, "product_code"]
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        valid_df = stream.dropna(subset=["customs_code", "product_code"])
        weights_df = valid_df.groupBy(*self.BOARD, "product_code").agg(
            *sum_measures("net_kg")
        )
        return weights_df.writeStream.outputMode("update").foreachBatch(self._publish)

    def _publish(self, batch_df: DataFrame, _batch_id: int) -> None:
        """Re-rank the updated groups. A ranking never shrinks, so upserting by rank leaves no stale rows."""
        write_report = self.weights.upsert(batch_df)
        updated_groups_df = (
            read_table(self.spark, write_report.path, self.weights.schema)
            .select(*self.BOARD)
            .distinct()
        )
        candidates_df = self.weights.read().join(
            broadcast_if_small(updated_groups_df), list(self.BOARD), "left_semi"
        )
        self.table.upsert(
            top_products_by_weight(
                candidates_df, self.BOARD, self.BOARD_SIZE
            ).withColumn("trucks", trucks())
        )

    def read(self) -> DataFrame:
        return self.table.read()
