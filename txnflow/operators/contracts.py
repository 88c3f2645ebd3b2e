"""Data contracts: declarative expectations evaluated in one aggregate.

An expectation names an aggregate that counts what it observes (rows, nulls,
values outside a set or range) and a rule that turns the observed count into a
pass or a fail.  A contract is an ordered list of expectations.  Evaluating it
is a single ``groupBy(...).agg(...)`` over the batch -- one scan for every
expectation together -- unpivoted to one report row per expectation.  The gate
reads that small report and raises one error naming every failure.

Expectations about single values also work row by row: :func:`failed_checks` names
those that a row breaks, so that offending rows can be set aside.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.schema import ALLOWED_CURRENCIES, AMOUNT_MAX, AMOUNT_MIN

REPORT_COLUMNS = ["check_no", "expectation", "column_name", "observed", "passed"]


class ContractError(ValueError):
    """Raised when a batch breaks its contract; lists every failed expectation."""

    def __init__(self, failures: list[str]):
        super().__init__("data contract failed: " + "; ".join(failures))
        self.failures = failures


@dataclass(frozen=True)
class Expectation:
    """One expectation: an observed-count aggregate and a rule that passes it."""

    name: str
    column: str | None
    observe: Callable[[], Column]
    holds: Callable[[Column], Column]
    describe: str
    broken_by: Callable[[], Column] | None = None
    """Whether a row breaks the expectation (never null); None for expectations about a whole batch."""


def row_count_between(min_rows: int | None = 1, max_rows: int | None = None) -> Expectation:
    """The batch has between ``min_rows`` and ``max_rows`` rows, bounds inclusive, either optional."""

    def holds(observed: Column) -> Column:
        ok = F.lit(True)
        if min_rows is not None:
            ok = ok & (observed >= F.lit(min_rows))
        if max_rows is not None:
            ok = ok & (observed <= F.lit(max_rows))
        return ok

    return Expectation(
        "row_count_between",
        None,
        lambda: F.count(F.lit(1)),
        holds,
        f"row count between {min_rows} and {max_rows}",
    )


def _no_row_breaks(name: str, column: str, broken: Callable[[], Column], describe: str) -> Expectation:
    return Expectation(name, column, lambda: F.count_if(broken()), lambda observed: observed == F.lit(0), describe, broken)


def not_null(column: str) -> Expectation:
    """No null in ``column``; NaN is a value and passes."""
    return _no_row_breaks("not_null", column, lambda: F.col(column).isNull(), f"{column} not null")


def in_set(column: str, values: Sequence[str]) -> Expectation:
    """Every non-null value of ``column`` is in ``values`` (exact, case-sensitive); nulls pass."""
    vals = list(values)
    return _no_row_breaks("in_set", column, lambda: F.col(column).isNotNull() & ~F.col(column).isin(vals), f"{column} in {vals}")


def between(column: str, low: float, high: float) -> Expectation:
    """Every non-null value lies in ``[low, high]``; nulls pass, NaN and infinities fail."""
    return _no_row_breaks(
        "between", column, lambda: F.col(column).isNotNull() & ~F.col(column).between(low, high), f"{column} between {low} and {high}"
    )


def transaction_contract() -> list[Expectation]:
    """The contract a batch of clean transactions must meet before it is published."""
    return [
        row_count_between(1, None),
        not_null("amount"),
        not_null("customer_id"),
        in_set("currency", ALLOWED_CURRENCIES),
        between("amount", AMOUNT_MIN, AMOUNT_MAX),
    ]


def failed_checks(expectations: Sequence[Expectation]) -> Column:
    """The names of the expectations that a row breaks, in declaration order; an empty array when there are none."""
    broken = [F.when(e.broken_by(), F.lit(e.name)) for e in expectations if e.broken_by is not None]
    return F.filter(F.array(*broken), lambda name: name.isNotNull())


def contract_report(
    df: DataFrame,
    expectations: Sequence[Expectation],
    group_cols: Sequence[str] = (),
    groups: DataFrame | None = None,
) -> DataFrame:
    """Evaluate the expectations per group in one aggregate; one report row per expectation.

    ``groups`` optionally lists every group that must be reported, so that a group
    whose batch came out empty is still reported (with zero observations).
    Columns: ``group_cols``, check_no, expectation, column_name, observed, passed.
    """
    observed = [e.observe().cast("bigint").alias(f"_o{i}") for i, e in enumerate(expectations)]
    agg = df.groupBy(*group_cols).agg(*observed)
    if groups is not None and group_cols:
        agg = groups.select(*group_cols).join(agg, list(group_cols), "left")
    elif groups is not None:
        raise ValueError("groups needs group_cols")
    entries = []
    for i, e in enumerate(expectations):
        obs = F.coalesce(F.col(f"_o{i}"), F.lit(0).cast("bigint"))
        entries.append(
            F.struct(
                F.lit(i + 1).alias("check_no"),
                F.lit(e.name).alias("expectation"),
                F.lit(e.column).cast("string").alias("column_name"),
                obs.alias("observed"),
                e.holds(obs).alias("passed"),
            )
        )
    return agg.select(*group_cols, F.inline(F.array(*entries)))


def failures(report: DataFrame) -> list[str]:
    """The failed expectations of a single-batch report, in declaration order."""
    rows = report.where(~F.col("passed")).orderBy("check_no").collect()
    return [f"{r.expectation}({r.column_name or ''}): observed {r.observed}" for r in rows]


def enforce(report: DataFrame) -> None:
    """Raise :class:`ContractError` when any expectation of the report failed."""
    failed = failures(report)
    if failed:
        raise ContractError(failed)
