"""Build star schema dimensions from code tables and join them to facts on demand."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, min_by

from quayside import runtime
from quayside.model import CODE_TABLES, DIMENSIONS

# The column that references the parent level in each dimension's hierarchy.
PARENT_COLUMNS = {
    "product": "hs6_code",
    "hs": "hs4_code",
    "factor": "factor_group",
    "country": "bloc_name",
    "state": "region_name",
    "municipality": "home_state_code",
    "unit": "unit_group",
    "mode": "mode_group",
    "customs": "customs_group",
}


def keep_first_per_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the entire row with the lowest ``line_no``, including its nulls."""
    value_cols = [name for name in df.columns if name not in (*key_cols, "line_no")]
    return df.groupBy(*key_cols).agg(
        *[min_by(name, "line_no").alias(name) for name in value_cols]
    )


def deduplicate_codes(
    df: DataFrame, table_name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first row for each non-null code in a code table."""
    code_col = CODE_TABLES[table_name].key
    return keep_first_per_key(df.filter(col(code_col).isNotNull()), [*by, code_col])


def with_blocs(
    countries: DataFrame, blocs: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    return countries.join(blocs, [*by, "country_code"], "left")


def build_dimension(
    name: str, read_code_table: Callable[[str], DataFrame], by: Sequence[str] = ()
) -> DataFrame:
    """Build a dimension with one row per non-null code, so that joins never duplicate fact rows.

    ``read_code_table`` returns the named code table with line numbers. A duplicate code keeps its
    first row, and a country in several blocs keeps its first bloc.
    """
    members = deduplicate_codes(read_code_table(name), name, by)
    return (
        with_blocs(members, deduplicate_codes(read_code_table("bloc"), "bloc", by), by)
        if name == "country"
        else members
    )


class Dimensions:
    """Lazily load the nine dimensions and join them to facts.

    ``get_size`` returns a dimension's size in bytes. Small dimensions are broadcast to avoid
    shuffling the facts and to prevent skew from a dominant product or country. Larger ones use a
    shuffle join. The ``by`` columns, such as a folder ID, are added to every join key.
    """

    def __init__(
        self,
        load: Callable[[str], DataFrame],
        get_size: Callable[[str], int],
        by: Sequence[str] = (),
    ):
        self._by = list(by)
        self._load = cache(load)
        self._size_of = cache(get_size)

    def __getitem__(self, name: str) -> DataFrame:
        return self._load(name)

    def attach(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add the ``columns`` missing from ``df``, joining only the dimensions that provide them.

        All rows are preserved, with null attributes for null or unmatched codes. Headings and sections
        are resolved through the product dimension, never from a product code prefix. Snowflaked
        dimensions are joined to each other first, so ``df`` needs only one join per foreign key.
        """
        existing_cols = set(df.columns)
        missing_cols = set(columns) - existing_cols
        lookups: dict[str, DataFrame] = {}
        joined_dims: dict[str, list[str]] = {}
        for name, (key, *attributes) in reversed(DIMENSIONS.items()):
            selected_cols = [
                attribute for attribute in attributes if attribute in missing_cols
            ]
            if not selected_cols:
                continue
            lookup, joined_dims[name] = (
                self[name].select(*self._by, key, *selected_cols),
                [],
            )
            for parent in [
                other for other in lookups if DIMENSIONS[other][0] in selected_cols
            ]:
                lookup = self.look_up(
                    lookup, parent, lookups.pop(parent), joined_dims[parent]
                )
                joined_dims[name] += [parent, *joined_dims[parent]]
            lookups[name] = lookup.drop(*set(selected_cols) - set(columns))
            missing_cols = (missing_cols - set(selected_cols) | {key}) - existing_cols
        if missing_cols:
            raise ValueError(
                f"cannot look up {columns} from rows without {sorted(missing_cols)}"
            )

        for name, lookup in lookups.items():
            df = self.look_up(df, name, lookup, joined_dims[name])
        return df

    def flag_listed(self, df: DataFrame, name: str, flag_col: str) -> DataFrame:
        """Add a boolean ``flag_col`` that is true if the row's code is in the dimension, even without a name."""
        known_codes = self[name].select(
            *self._by, DIMENSIONS[name][0], lit(True).alias(flag_col)
        )
        return self.look_up(df, name, known_codes).fillna({flag_col: False})

    def look_up(
        self,
        df: DataFrame,
        name: str,
        lookup: DataFrame,
        joined_dims: Sequence[str] = (),
    ) -> DataFrame:
        """Left join ``lookup``, which must have at most one row per code of the dimension.

        The lookup is broadcast only if this dimension and ``joined_dims`` together fit the broadcast limit.
        Otherwise a sort-merge join is hinted, since Spark would use the compressed size and broadcast it anyway.
        """
        is_small = (
            sum(map(self._size_of, (name, *joined_dims))) <= runtime.MAX_BROADCAST_BYTES
        )
        return df.join(
            lookup.hint("broadcast" if is_small else "merge"),
            [*self._by, DIMENSIONS[name][0]],
            "left",
        )


def list_dimension_members(dimensions: Dimensions) -> DataFrame:
    """Union all dimensions into one DataFrame of ``dimension``, ``code``, ``name`` and ``parent``."""

    def select_members(dimension: str) -> DataFrame:
        code_col = DIMENSIONS[dimension][0]
        return dimensions[dimension].select(
            lit(dimension).alias("dimension"),
            col(code_col).alias("code"),
            col(code_col.replace("_code", "_name")).alias("name"),
            col(PARENT_COLUMNS[dimension]).alias("parent"),
        )

    return reduce(DataFrame.union, map(select_members, DIMENSIONS))
