"""Validate the cities and states of customers and sellers against their postal areas."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.text import cleaned, state_code
from ordermart.operators.frames import broadcast_if_small, skew_safe_join
from ordermart.reports.places import ZIP_PREFIX
from ordermart.scratch import materialize

ADDRESS_FIELDS = ("city", "state")


def _empty_to_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def _select_addresses(df: DataFrame, entity: str) -> DataFrame:
    return df.select(
        F.lit(f"{entity}s").alias("table_name"),
        F.col(f"{entity}_id").alias("row_key"),
        F.col(f"{entity}_{ZIP_PREFIX}").alias(ZIP_PREFIX),
        _empty_to_null(cleaned(f"{entity}_city")).alias("city"),
        _empty_to_null(state_code(f"{entity}_state")).alias("state"),
    )


def _finding(actual: Column, expected: Column) -> Column:
    # Use a UDF because Spark has no built-in function for Unicode decomposition.
    @F.arrow_udf("boolean")
    def equals_ignoring_accents(*texts: pa.Array) -> pa.Array:
        return pc.equal(
            *(
                pc.replace_substring_regex(
                    pc.utf8_normalize(text, "NFD"), r"\p{Mn}", ""
                )
                for text in texts
            )
        )

    is_mismatch = actual != expected
    return (
        F.when(expected.isNull(), "unchecked")
        .when(actual.isNull(), "filled")
        .when(~is_mismatch, "confirmed")
        .when(
            equals_ignoring_accents(
                F.when(is_mismatch, actual), F.when(is_mismatch, expected)
            ),
            "respelled",
        )
        .otherwise("conflict")
    )


def repair_addresses(
    customers: DataFrame, sellers: DataFrame, areas: DataFrame
) -> DataFrame:
    """Return each customer's and seller's repaired `city` and `state`, with a validation finding for each field.

    Missing values are 'filled' from the postal area, and values that differ only in accents are 'respelled' to
    match it. Any other mismatch is reported as a 'conflict' and left unchanged.
    """
    area_lookup = materialize(
        areas.select(
            ZIP_PREFIX,
            *[
                _empty_to_null(F.col(field)).alias(f"area_{field}")
                for field in ADDRESS_FIELDS
            ],
        )
    )
    addresses = _select_addresses(customers, "customer").union(
        _select_addresses(sellers, "seller")
    )
    findings = {
        f"{field}_finding": _finding(F.col(field), F.col(f"area_{field}"))
        for field in ADDRESS_FIELDS
    }
    validated_df = skew_safe_join(
        addresses, broadcast_if_small(area_lookup), ZIP_PREFIX
    ).withColumns(findings)
    repair_exprs = [
        f"IF({field}_finding IN ('filled', 'respelled'), area_{field}, {field}) AS {field}"
        for field in ADDRESS_FIELDS
    ]
    return validated_df.selectExpr("table_name", "row_key", *repair_exprs, *findings)
