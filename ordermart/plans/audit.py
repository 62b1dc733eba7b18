"""Run data quality rules against a built warehouse and persist the report."""

import uuid
from collections.abc import Collection, Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.models.warehouse import MODELS, compute_mart_stats, upstream_of
from ordermart.operators.frames import create_literal_df
from ordermart.plans.build import write_marts
from ordermart.quality.catalogue import ALL_RULES
from ordermart.quality.rules import Rule, run_checks
from ordermart.sources.store import TableStore

LATEST_REPORT_TABLE = "test_report"
REPORT_HISTORY_TABLE = "test_history"


class Audit:
    """The persisted `report` of one test run, with one row per rule and its failure count."""

    def __init__(self, report: DataFrame):
        self.report = report

    @cached_property
    def failed_rule_count(self) -> int:
        return self.report.filter("failures > 0").count()

    @property
    def passed(self) -> bool:
        return self.failed_rule_count == 0

    def per_model(self) -> DataFrame:
        """Return the total and failed rule counts for each tested model."""
        return self.report.groupBy("model").agg(
            F.count("*").alias("rule_count"),
            F.count_if(F.col("failures") > 0).alias("failed_rule_count"),
        )

    def model_status(self) -> DataFrame:
        """Return `per_model` with a `status`: 'blocked' by an upstream failure, otherwise 'failed' or 'passed'."""
        dependencies = [
            (name, upstream) for name in MODELS for upstream in upstream_of(name)
        ]
        lineage = create_literal_df(
            self.report.sparkSession, dependencies, "model string, upstream string"
        )
        failed = self.report.filter("failures > 0").selectExpr("model AS upstream")
        blocked = (
            lineage.join(failed, "upstream", "left_semi")
            .selectExpr("model", "TRUE AS is_blocked")
            .distinct()
        )
        status = F.when(F.col("is_blocked"), "blocked").when(
            F.col("failed_rule_count") > 0, "failed"
        )
        models = self.per_model().join(blocked, "model", "left")
        return models.withColumn("status", status.otherwise("passed")).drop(
            "is_blocked"
        )


def audit_models(
    models: Mapping[str, DataFrame],
    store: TableStore,
    rules: Sequence[Rule] = ALL_RULES,
    run_id: str | None = None,
) -> Audit:
    """Evaluate all `rules` regardless of upstream failures, replace the latest report and append to the history."""
    report = run_checks(models, rules)
    staged = store.stage(
        LATEST_REPORT_TABLE,
        report.withColumn("run_id", F.lit(run_id or uuid.uuid4().hex)),
    )
    store.commit(
        {
            LATEST_REPORT_TABLE: staged,
            REPORT_HISTORY_TABLE: store.extended(REPORT_HISTORY_TABLE, staged),
        }
    )
    return Audit(store[LATEST_REPORT_TABLE].drop("run_id"))


def rebuild_selected(
    raw: Mapping[str, DataFrame], store: TableStore, selection: Collection[str]
) -> Audit:
    """Rebuild only the selected marts and run only the selected models' rules. Failures don't trigger a rollback."""
    models = write_marts(raw, store, selection)
    return audit_models(
        models, store, [rule for rule in ALL_RULES if rule.model in selection]
    )


def summarize_rebuild(store: TableStore, audit: Audit) -> DataFrame:
    """Summarize each stored mart after `rebuild_selected`: its size, whether it was rebuilt and any failed rules."""
    rule_counts = audit.per_model().withColumnRenamed("model", "mart")
    marts = (
        compute_mart_stats(store)
        .join(rule_counts, "mart", "left")
        .withColumn("rebuilt", F.col("rule_count").isNotNull())
    )
    return marts.select(
        "mart", "rebuilt", "row_count", "control_total", "failed_rule_count"
    )
