"""Validate source table constraints that Parquet can't enforce: primary keys, required columns and state length."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.checks import flag_duplicates
from ordermart.scratch import materialize
from ordermart.sources.csv_text import case_by_table, typed_column_exprs
from ordermart.sources.schemas import STATE_LENGTH, SourceTable


def _build_constraint_sql(table: SourceTable, column_exprs: Mapping[str, str]) -> str:
    """Build a SQL struct of a row's primary key and row-level violation flags from its column expressions."""
    key_exprs = (
        [] if table.identity else [column_exprs[column] for column in table.primary_key]
    )
    required_exprs = key_exprs + [column_exprs[column] for column in table.required]
    has_key = " AND ".join(f"{expr} IS NOT NULL" for expr in key_exprs) or "FALSE"
    key_parts = ", ".join(f"CAST({expr} AS string)" for expr in key_exprs or ["NULL"])
    missing_required = (
        " OR ".join(f"{expr} IS NULL" for expr in required_exprs) or "FALSE"
    )
    state_too_long = (
        f"length(rtrim({column_exprs[table.state]})) > {STATE_LENGTH}"
        if table.state
        else "FALSE"
    )
    return (
        f"struct(IF({has_key}, array({key_parts}), NULL) AS whole_key, "
        f"{missing_required} AS required, {state_too_long} AS state_length)"
    )


def _find_violations(
    df: DataFrame,
    constraint_sql: str,
    keep_cols: Sequence[str],
    scope: Sequence[str],
    stored: bool,
) -> DataFrame:
    candidates = df.selectExpr(*keep_cols, f"inline(array({constraint_sql}))")
    candidates = candidates.filter("whole_key IS NOT NULL OR required OR state_length")
    # The keys are read twice, to count and to flag duplicates; materialize them to avoid reparsing every record.
    candidates = candidates if stored else materialize(candidates)
    flagged = flag_duplicates(candidates, [*scope, "whole_key"], "primary_key")
    results = flagged.unpivot(
        list(keep_cols),
        ["required", "primary_key", "state_length"],
        "violation",
        "is_broken",
    )
    return results.filter("is_broken").drop("is_broken")


def check_constraints(df: DataFrame, table: SourceTable) -> DataFrame:
    """Return the typed rows of `table` that violate a constraint, with one row per `violation`.

    A violation is 'required', 'primary_key' (on every row that shares a key) or 'state_length'.
    """
    constraint_sql = _build_constraint_sql(
        table, {name: name for name in table.columns}
    )
    return _find_violations(df, constraint_sql, df.columns, (), stored=False)


def check_record_constraints(
    records: DataFrame,
    keep_cols: Sequence[str],
    scope: Sequence[str],
    stored: bool = False,
) -> DataFrame:
    """Run the same checks as `check_constraints` on the readable CSV records of all tables at once.

    Keys must be unique within the `scope` columns, which must be a subset of `keep_cols`.
    Set `stored` if the records are already materialized.
    """
    constraint_sql = case_by_table(
        lambda table: _build_constraint_sql(table, typed_column_exprs(table))
    )
    return _find_violations(
        records.filter(F.isnull("reason")), constraint_sql, keep_cols, scope, stored
    )
