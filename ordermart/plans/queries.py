"""Warehouse jobs as queries over an export directory. They write to a work folder if `output` is omitted."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.models.warehouse import (
    MARTS,
    STAR_SCHEMA,
    compute_mart_stats,
    compute_model_stats,
    register_views,
)
from ordermart.operators.frames import count_rows, union_all
from ordermart.plans.audit import Audit, audit_models
from ordermart.plans.build import (
    BuildStopped,
    get_finished_marts,
    get_run_status,
    write_marts,
)
from ordermart.plans.incremental import (
    CUSTOMER_ORDERS,
    LOOKUP_SORT_KEYS,
    ORDER_FACT,
    customer_summary,
)
from ordermart.plans.preview import preview_changes
from ordermart.plans.publish import Destination, audit_and_publish, sync_and_publish
from ordermart.quality import reconciliation
from ordermart.quality.catalogue import MART_RULES
from ordermart.quality.rules import run_checks
from ordermart.scratch import create_work_folder
from ordermart.sources.exports import Exports, register_exports
from ordermart.sources.logs import stream_both_logs
from ordermart.sources.schemas import SOURCES
from ordermart.sources.store import TableStore


def _destination(spark: SparkSession, output: str | None) -> Destination:
    return Destination(spark, output or create_work_folder(spark))


def _build_and_audit(spark: SparkSession, data_dir: str, output: str | None) -> Audit:
    store = _destination(spark, output).candidate()
    return audit_models(write_marts(Exports(spark, data_dir).open(), store), store)


def build_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the eight marts, register the 15 views, and return statistics for all 23 models."""
    models = write_marts(
        Exports(spark, data_dir).open(), _destination(spark, output).candidate()
    )
    register_views(models)
    return compute_model_stats(models)


def audit_mart_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the marts and count the failures of each mart rule on the written data."""
    return run_checks(
        write_marts(Exports(spark, data_dir), _destination(spark, output).candidate()),
        MART_RULES,
    )


def audit_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and audit all models, and report each as passed, failed or blocked by an upstream failure."""
    return _build_and_audit(spark, data_dir, output).model_status()


def audit_all_rules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and audit all models, and return the stored report with failure counts for all 110 rules."""
    return _build_and_audit(spark, data_dir, output).report


def reconcile_marts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reconcile the stored reporting marts against the order fact table, building only the missing marts."""
    store = _destination(spark, output).candidate()
    write_marts(
        Exports(spark, data_dir), store, [mart for mart in MARTS if mart not in store]
    )
    return reconciliation.reconcile_marts(store)


def publish_checked_marts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish marts built from non-quarantined rows, then try to replace them with marts built from all rows.

    Readers get the full dataset if it passes the audit, and the valid subset otherwise. For each attempt
    and mart, return the number of rows built and the number visible to readers afterwards.
    """
    destination = _destination(spark, output)
    exports = Exports(spark, data_dir)
    quarantine = destination.quarantine()
    quarantine.sort(exports)
    reports = []
    for attempt, raw in enumerate((quarantine.kept, exports), start=1):
        result = audit_and_publish(raw, destination)
        built_counts, visible_counts = (
            count_rows({mart: tables[mart] for mart in MARTS}, "mart", count_column)
            for tables, count_column in (
                (result.models, "built_rows"),
                (destination.published(), "visible_rows"),
            )
        )
        reports.append(
            built_counts.join(visible_counts, "mart").select(
                F.lit(attempt).alias("attempt"),
                "mart",
                "built_rows",
                F.lit(result.audit.failed_rule_count)
                .cast("bigint")
                .alias("failed_rule_count"),
                F.lit(result.audit.passed).alias("published"),
                "visible_rows",
            )
        )
    return union_all(reports)


def sync_build_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sync, build, audit, and publish if every rule passes. Return statistics and failed rule counts per model."""
    destination = _destination(spark, output)
    register_exports(destination.raw(), data_dir)
    result = sync_and_publish(data_dir, destination)
    model_stats = compute_model_stats(result.models).join(
        result.audit.per_model(), "model"
    )
    published = F.lit(result.audit.passed).alias("published")
    return model_stats.select(
        "model", "row_count", "control_total", "failed_rule_count", published
    )


def resume_stopped_build(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_id: str = "two-part-build",
) -> DataFrame:
    """Build in two attempts: stop once the star schema is written, then resume from the persisted state."""
    destination = _destination(spark, output)
    exports = Exports(spark, data_dir)
    initial_store = destination.candidate()
    with suppress(BuildStopped):
        write_marts(
            exports,
            initial_store,
            MARTS,
            run_id,
            lambda: get_finished_marts(initial_store, run_id) >= set(STAR_SCHEMA),
        )
    resumed_store = destination.candidate()
    write_marts(exports, resumed_store, MARTS, run_id)
    attempts = get_run_status(resumed_store, run_id).selectExpr(
        "mart", "attempt AS built_in_attempt"
    )
    return attempts.join(compute_mart_stats(resumed_store), "mart")
