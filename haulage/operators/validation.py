"""Record validation: the first failing check names the reason a record is rejected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_failure(checks: list[tuple[str, Column]]) -> Column:
    """Reason of the first check whose failure condition holds, else null.

    A condition that evaluates to null counts as not failing, so checks
    further down may assume the fields earlier checks guarantee.
    """
    return F.coalesce(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(reason)) for reason, cond in checks])


def split(df: DataFrame, reason_col: str = "reason") -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows); both keep every column."""
    return df.where(F.col(reason_col).isNull()), df.where(F.col(reason_col).isNotNull())
