"""Data-quality checks as DataFrames of violations, and reports over them.

A check never stops a run: it yields the offending rows (or keys) and a
failure count, and the report grades it 'warn' when anything fails. NULL
handling follows the usual test definitions: a NULL fails only ``not_null``,
passes value and range tests, and is a value like any other in a
``unique_combination`` key.

A report fuses all row-level checks of one relation into a single scan
(``count_if`` per check); key checks each need one aggregation. Violations stay
distributed: only the per-check counts come back, as a small DataFrame.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROW_KINDS = {"not_null", "positive", "non_negative", "between_0_1"}
KEY_KINDS = {"unique", "accepted_values", "unique_combination"}
WARN, PASS, ERROR = "warn", "pass", "error"


@dataclass(frozen=True)
class Check:
    """One declared test: ``relation.column.kind`` (multi-column names joined by '+')."""

    relation: str
    columns: tuple[str, ...]
    kind: str
    values: tuple[str, ...] = field(default=())

    @property
    def name(self) -> str:
        return f"{self.relation}.{'+'.join(self.columns)}.{self.kind}"


def failing_row(check: Check) -> Column:
    """Predicate true on rows that fail a row-level check (NULL passes all but not_null)."""
    c = F.col(check.columns[0])
    if check.kind == "not_null":
        return c.isNull()
    if check.kind == "positive":
        return c <= 0
    if check.kind == "non_negative":
        return c < 0
    if check.kind == "between_0_1":
        return (c < 0) | (c > 1)
    raise ValueError(f"{check.kind} is not a row-level check")


def failing_rows(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Rows that fail any of the row-level ``checks``, once per failed check, with its name in ``check_name``; one scan."""
    failed = F.array_compact(F.array(*(F.when(failing_row(c), F.lit(c.name)) for c in checks)))
    return df.select("*", F.explode(failed).alias("check_name"))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def check_expression(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where ``predicate`` is false; a NULL outcome passes."""
    return df.where(~predicate)


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values occurring more than once, with their row counts."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1))


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values outside ``values`` (exact text), with their row counts."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values)).groupBy(column)
            .agg(F.count(F.lit(1)).alias("row_count")))


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Combinations (NULL as a value) occurring more than once, with their row counts."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1))


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field_: str) -> DataFrame:
    """Child rows whose non-NULL key matches no parent value (exact match)."""
    keys = parent.select(F.col(field_).alias("_parent_key")).where(
        F.col("_parent_key").isNotNull()).distinct()
    return (child.where(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("_parent_key"), "left_anti"))


def violations(df: DataFrame, check: Check) -> DataFrame:
    """The failing rows (row checks) or failing keys with counts (key checks)."""
    if check.kind in ROW_KINDS:
        return df.where(failing_row(check))
    if check.kind == "unique":
        return check_unique(df, check.columns[0])
    if check.kind == "accepted_values":
        return check_accepted_values(df, check.columns[0], check.values)
    if check.kind == "unique_combination":
        return check_unique_combination(df, check.columns)
    raise ValueError(check.kind)


def _row_check_counts(df: DataFrame, checks: list[Check]) -> DataFrame:
    """All row-level checks of one relation in one scan, one output row per check."""
    aggs = [F.count_if(failing_row(c)).cast("bigint").alias(f"_c{i}") for i, c in enumerate(checks)]
    wide = df.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c.name).alias("check_name"), F.lit(c.relation).alias("relation"),
                 F.col(f"_c{i}").alias("failures")) for i, c in enumerate(checks)]))
    return wide.select(stacked.alias("r")).select("r.*")


def _key_check_count(df: DataFrame, check: Check) -> DataFrame:
    return violations(df, check).agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
        F.lit(check.name).alias("check_name"), F.lit(check.relation).alias("relation"),
        "failures")


def failure_counts(relations: dict[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """(check_name, relation, failures) for every check, as one lazy DataFrame."""
    parts = []
    for rel, df in relations.items():
        mine = [c for c in checks if c.relation == rel]
        rows = [c for c in mine if c.kind in ROW_KINDS]
        if rows:
            parts.append(_row_check_counts(df, rows))
        parts.extend(_key_check_count(df, c) for c in mine if c.kind in KEY_KINDS)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def graded(counts: DataFrame) -> DataFrame:
    """Add status: 'warn' when a check has failures, else 'pass' (a warning never stops a run)."""
    return counts.withColumn("status", F.when(F.col("failures") > 0, F.lit(WARN))
                             .otherwise(F.lit(PASS)))


def quality_report(relations: dict[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """One row per check: check_name, relation, failures and status."""
    return graded(failure_counts(relations, checks)).select(
        "check_name", "relation", "failures", "status")


# --------------------------------------------------------------------------- freshness

@dataclass(frozen=True)
class Freshness:
    """How stale a source may get: warn and error ages for its newest loaded_at value."""

    source_name: str
    loaded_at_field: str
    warn_after: dt.timedelta
    error_after: dt.timedelta


def _floor_seconds(micros: Column) -> Column:
    """Whole seconds, rounded down (toward minus infinity), in exact integer arithmetic."""
    secs = micros.cast("decimal(20,0)") / F.lit(1_000_000)
    return F.floor(secs).cast("bigint")


def check_freshness(df: DataFrame, rule: Freshness, as_of: dt.datetime) -> DataFrame:
    """Grade the newest value of ``rule.loaded_at_field`` against ``as_of`` (zone-free).

    A date is read as its midnight. The age is in whole seconds, rounded down;
    only an age strictly beyond a limit raises the status. With no value at
    all the status is 'error'.
    """
    newest = df.agg(F.max(F.col(rule.loaded_at_field).cast(T.TimestampNTZType())).alias("m"))
    as_of_col = F.lit(as_of.isoformat(sep=" ")).cast(T.TimestampNTZType())
    age_micros = F.timestamp_diff("MICROSECOND", F.col("m"), as_of_col)
    age = _floor_seconds(age_micros)
    warn_s = int(rule.warn_after.total_seconds())
    error_s = int(rule.error_after.total_seconds())
    status = (F.when(F.col("max_loaded_at").isNull(), F.lit(ERROR))
              .when(F.col("age_seconds") > error_s, F.lit(ERROR))
              .when(F.col("age_seconds") > warn_s, F.lit(WARN))
              .otherwise(F.lit(PASS)))
    return (newest.select(F.lit(rule.source_name).alias("source_name"),
                          F.lit(rule.loaded_at_field).alias("loaded_at_field"),
                          F.col("m").alias("max_loaded_at"), age.alias("age_seconds"))
            .withColumn("status", status))
