"""Pre-publication validation that reconciles facts against the publisher's control totals."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from quayside.model import Grain, fact_files
from quayside.operators.reconcile import (
    reconcile,
    summarize_checks,
    compute_yearly_totals,
)
from quayside.runtime import materialize

log = logging.getLogger(__name__)


class ValidationResult(NamedTuple):
    """The results of all checks, not just the first failure, and the overall pass/fail status."""

    checks: DataFrame
    n_checks: int
    n_failed: int
    ok: bool


def validate(
    facts: Mapping[Grain, DataFrame], control_lines: DataFrame, years: Iterable[int]
) -> ValidationResult:
    """Reconcile each volume's facts for ``years`` against its control lines. Validation fails if no checks run."""
    totals = reduce(
        DataFrame.union,
        [
            compute_yearly_totals(df, grain, ["volume_id"])
            for grain, df in facts.items()
        ],
    )
    checks = materialize(reconcile(totals, control_lines, fact_files(facts, years)))
    n_checks, n_failed, all_ok = summarize_checks(checks, by=()).first()
    ok = all_ok and n_checks > 0
    log.info(
        "validation %s: %d of %d checks failed",
        "passed" if ok else "failed",
        n_failed,
        n_checks,
    )
    return ValidationResult(checks, n_checks, n_failed, ok)
