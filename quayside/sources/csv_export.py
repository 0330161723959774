"""Export reports as spreadsheet-compatible CSV."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def write_csv(df: DataFrame, path: str, order_by: Sequence[Column | str]) -> None:
    """Write ``df`` to a new directory as sorted UTF-8 CSV with a header.

    Commas, quotes and whitespace in values are preserved. A small report produces one part file;
    a large one is sorted across its part files.
    """
    df.orderBy(*order_by).write.csv(
        path,
        header=True,
        encoding="UTF-8",
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
