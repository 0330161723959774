"""Headline KPIs: totals per flow, trade balance, turnover and the landed cost of imports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from quayside.functions.display import (
    count_text,
    flow_label,
    money_text,
    price_text,
    weight_text,
)
from quayside.functions.literals import create_literal_df
from quayside.functions.measures import (
    cif_usd,
    sum_for_flow,
    price_per_kg,
    record_count,
    sum_measures_or_zero,
)
from quayside.model import EXPORTS, FLOWS, IMPORTS
from quayside.operators.filters import TradeFilter


def compute_flow_metrics(
    totals: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute summed measures, average price, balance and turnover per ``by`` group and flow in ``totals``.

    A missing flow counts as 0, so a group with only exports shows a surplus.
    """
    flow_aggs = [
        struct(
            lit(flow).alias("flow"),
            bool_or(col("flow") == flow).alias("occurs"),
            *[
                zeroifnull(sum_for_flow(flow, measure)).alias(measure)
                for measure in measures
            ],
        ).alias(flow)
        for flow in FLOWS
    ]
    exports_usd = col(EXPORTS)["fob_usd"]
    imports_usd = col(IMPORTS)["fob_usd"]
    return (
        totals.groupBy(*by)
        .agg(*flow_aggs)
        .select("*", inline(array(*FLOWS)))
        .filter("occurs")
        .select(
            *by,
            "flow",
            *measures,
            zeroifnull(price_per_kg()).alias("avg_price"),
            (exports_usd - imports_usd).alias("balance_usd"),
            (exports_usd + imports_usd).alias("turnover_usd"),
        )
    )


def kpis(lines: DataFrame, flows: Sequence[str] = FLOWS) -> DataFrame:
    """Return one row of KPIs for each of ``flows``, zero-filled if the flow has no records.

    A record with null freight or insurance counts toward FOB but not CIF, so
    ``freight_insurance_usd`` can be negative. ``stat_qty`` is summed regardless of unit. ``lines`` may be
    pre-aggregated if it has ``n_records`` and ``cif_usd``.
    """
    records = lines.filter(TradeFilter(flows=flows).condition())
    if "n_records" not in records.columns:
        records = records.withColumns({"n_records": lit(1), "cif_usd": cif_usd()})
    placeholders = create_literal_df(
        lines.sparkSession, [(flow,) for flow in flows], "flow string"
    )
    measures = ["n_records", "fob_usd", "net_kg", "stat_qty"]
    metrics = compute_flow_metrics(
        records.unionByName(placeholders, allowMissingColumns=True),
        [*measures, "cif_usd"],
    )

    cif = when(col("flow") == IMPORTS, col("cif_usd"))
    return metrics.select(
        "flow",
        *measures,
        "avg_price",
        cif.alias("cif_usd"),
        (cif - col("fob_usd")).alias("freight_insurance_usd"),
        "balance_usd",
        "turnover_usd",
        (col("balance_usd") >= 0).alias("is_surplus"),
    )


def with_formatted_metrics(metrics: DataFrame) -> DataFrame:
    """Add display strings for ``fob_usd``, ``net_kg``, price per kg and ``n_records``."""
    return metrics.withColumns(
        {
            "fob_text": money_text(col("fob_usd")),
            "weight_text": weight_text(col("net_kg")),
            "price_text": price_text(price_per_kg()),
            "records_text": count_text(col("n_records")),
        }
    )


def kpi_tiles(metrics: DataFrame) -> DataFrame:
    """Format the output of :func:`kpis` for dashboard tiles. CIF is shown only when it is nonzero."""
    has_cif = col("cif_usd") != 0
    return with_formatted_metrics(metrics).select(
        "flow",
        flow_label(col("flow")).alias("flow_label"),
        "fob_text",
        "weight_text",
        "price_text",
        "records_text",
        when(has_cif, money_text(col("cif_usd"))).alias("cif_text"),
        when(has_cif, money_text(col("freight_insurance_usd"))).alias(
            "freight_insurance_text"
        ),
        money_text(col("balance_usd")).alias("balance_text"),
        when(col("is_surplus"), "Superávit")
        .otherwise("Déficit")
        .alias("balance_label"),
        money_text(col("turnover_usd")).alias("turnover_text"),
    )


def aggregate_import_cif(lines: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum the FOB and CIF value of imports per ``by`` group and count the records with a null CIF value."""
    return (
        lines.filter(col("flow") == IMPORTS)
        .withColumn("cif_usd", cif_usd())
        .groupBy(*by)
        .agg(
            record_count(),
            count_if(isnull("cif_usd")).alias("n_without_cif"),
            *sum_measures_or_zero("fob_usd", "cif_usd"),
        )
        .withColumn("freight_insurance_usd", col("cif_usd") - col("fob_usd"))
    )
