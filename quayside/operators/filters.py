"""User-defined trade filters for product-grain and municipality-grain facts."""

from __future__ import annotations

import logging
import operator
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from quayside.functions.periods import period, window_start
from quayside.model import EXPORTS, FLOWS
from quayside.operators.dimensions import Dimensions

log = logging.getLogger(__name__)

# Maps each code list field of TradeFilter to the column that it filters.
CODE_FILTER_COLUMNS = {
    "countries": "country_code",
    "states": "state_code",
    "sections": "section_code",
    "headings": "hs4_code",
    "modes": "mode_code",
    "factors": "factor_code",
    "customs": "customs_code",
    "products": "product_code",
}
MUNICIPAL_FILTER_FIELDS = ("countries", "states")


@dataclass(frozen=True, kw_only=True)
class TradeFilter:
    """Filter criteria for trade facts. A row must match every non-empty list, and nulls never match.

    ``flows`` defaults to exports. ``period_start`` and ``period_end`` (YYYYMM, e.g. 202511) define an
    inclusive range that overrides ``years`` and ``months``. The range is ignored unless both are set.
    """

    flows: Sequence[str] = ()
    years: Sequence[int] = ()
    months: Sequence[int] = ()
    period_start: int | None = None
    period_end: int | None = None
    countries: Sequence[str] = ()
    states: Sequence[str] = ()
    sections: Sequence[str] = ()
    headings: Sequence[str] = ()
    modes: Sequence[str] = ()
    factors: Sequence[str] = ()
    customs: Sequence[str] = ()
    products: Sequence[str] = ()

    def __post_init__(self):
        for name in ("flows", "years", "months", *CODE_FILTER_COLUMNS):
            values = getattr(self, name) or ()
            if isinstance(values, str):
                raise TypeError(
                    f"{name} takes a list of values, not the text {values!r}"
                )
            object.__setattr__(self, name, tuple(dict.fromkeys(values)))
        if not set(self.flows) <= set(FLOWS):
            raise ValueError(f"unknown flow in {self.flows}; choose from {FLOWS}")
        object.__setattr__(self, "flows", self.flows or (EXPORTS,))

    @property
    def has_range(self) -> bool:
        return self.period_start is not None and self.period_end is not None

    @property
    def allowed(self) -> dict[str, Sequence]:
        """The allowed values for each column with an active list filter."""
        flow_filters = {} if set(self.flows) == set(FLOWS) else {"flow": self.flows}
        date_filters = (
            {} if self.has_range else {"year": self.years, "month": self.months}
        )
        code_filters = {
            column: getattr(self, name) for name, column in CODE_FILTER_COLUMNS.items()
        }
        return {
            column: values
            for column, values in (flow_filters | date_filters | code_filters).items()
            if values
        }

    @property
    def product_grain_lists(self) -> list[str]:
        """The names of the active filter fields that do not apply to municipality facts."""
        return [
            name
            for name in CODE_FILTER_COLUMNS
            if getattr(self, name) and name not in MUNICIPAL_FILTER_FIELDS
        ]

    def with_both_flows(self) -> TradeFilter:
        return replace(self, flows=FLOWS)

    def at_municipal_grain(self) -> TradeFilter:
        return replace(self, **dict.fromkeys(self.product_grain_lists, ()))

    def in_last_months(self, n_months: int, last_period: int) -> TradeFilter:
        return replace(
            self,
            period_start=window_start(last_period, n_months),
            period_end=last_period,
        )

    def range_condition(self) -> Column:
        """Build the period range predicate, if any, with a redundant ``year`` filter for partition pruning."""
        if not self.has_range:
            return lit(True)
        in_year_range = col("year").between(
            self.period_start // 100, self.period_end // 100
        )
        return in_year_range & period().between(self.period_start, self.period_end)

    def condition(self) -> Column:
        """Build the full filter predicate. The input must have every column in ``allowed``."""
        predicates = [
            col(column).isin(list(values)) for column, values in self.allowed.items()
        ]
        return reduce(operator.and_, predicates, self.range_condition())


ALL_TRADE = TradeFilter(flows=FLOWS)


def filter_lines(
    lines: DataFrame, dimensions: Dimensions, trade_filter: TradeFilter
) -> DataFrame:
    """Filter product facts, keeping any dimension columns joined to evaluate the filter."""
    return dimensions.attach(lines, *trade_filter.allowed).filter(
        trade_filter.condition()
    )


def filter_municipal(municipal: DataFrame, trade_filter: TradeFilter) -> DataFrame:
    """Filter municipality facts by flow, period, country and state. Other criteria are ignored with a warning."""
    if ignored_fields := trade_filter.product_grain_lists:
        log.warning(
            "municipality facts are not filtered by %s", ", ".join(ignored_fields)
        )
    return municipal.filter(trade_filter.at_municipal_grain().condition())
