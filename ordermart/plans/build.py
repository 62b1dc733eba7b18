"""Build and persist the marts, with support for selective and resumable runs."""

import logging
import uuid
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame

from ordermart.functions.orders import ORDER_DATE
from ordermart.models.warehouse import (
    MARTS,
    MODELS,
    REPORTING_MARTS,
    STAR_SCHEMA,
    Warehouse,
)
from ordermart.operators.frames import create_literal_df
from ordermart.session import run_concurrently
from ordermart.sources.exports import Exports
from ordermart.sources.store import TableStore

log = logging.getLogger(__name__)


class BuildStopped(Exception):
    """Raised when a stop is requested before all marts in a build have finished."""


class SourceChanged(Exception):
    """Raised when a run can't be resumed because its original source tables are no longer available."""


def _records(store: TableStore, run_id: str) -> dict[str, dict]:
    """Return the stored build record of each mart in a run."""
    records = {mart: store.notes.get(f"build:{mart}", {}) for mart in MARTS}
    return {
        mart: record
        for mart, record in records.items()
        if record.get("run_id") == run_id
    }


def get_finished_marts(store: TableStore, run_id: str) -> set[str]:
    """Return the marts that a run has committed and that haven't been modified since."""
    return {
        mart
        for mart, record in _records(store, run_id).items()
        if record["status"] == "finished"
        and record.get("folders") == list(store.tables[mart].folders)
        and not store.tables[mart].batches
    }


def _get_source_identity(raw: Mapping[str, DataFrame]) -> dict:
    """Return a fingerprint that identifies the source tables across attempts."""
    if isinstance(raw, TableStore):
        return {"root": raw.root, "version": raw.version}
    return (
        raw.stamp()
        if isinstance(raw, Exports)
        else {name: df.semanticHash() for name, df in raw.items()}
    )


def _resolve_pinned_source(
    raw: Mapping[str, DataFrame], store: TableStore, run_id: str
) -> tuple[Mapping[str, DataFrame], dict]:
    """Return the source that a run's finished marts were built from, and its identity."""
    current_identity = _get_source_identity(raw)
    finished_marts = get_finished_marts(store, run_id)
    pinned_identity = (
        _records(store, run_id)[min(finished_marts)]["source"]
        if finished_marts
        else current_identity
    )
    if pinned_identity == current_identity:
        return raw, current_identity
    if isinstance(raw, TableStore) and pinned_identity.get("root") == raw.root:
        log.warning(
            "run %s goes on from version %d of its source, not the latest",
            run_id,
            pinned_identity["version"],
        )
        return raw.at(pinned_identity["version"]), pinned_identity
    raise SourceChanged(
        f"run {run_id} began with other source tables; start a run under another id"
    )


def get_resumable_sources(store: TableStore) -> list[TableStore]:
    """Return the source versions required to resume interrupted runs."""
    records = [store.notes.get(f"build:{mart}", {}) for mart in MARTS]
    sources = [
        record.get("source", {})
        for record in records
        if record.get("status") != "finished"
    ]
    return [TableStore(store.spark, **source) for source in sources if "root" in source]


def get_run_status(store: TableStore, run_id: str) -> DataFrame:
    """Return each mart in a run with its `status` ('pending', 'failed' or 'finished') and the `attempt` that set it."""
    rows = [
        (mart, record["status"], record["attempt"])
        for mart, record in _records(store, run_id).items()
    ]
    return create_literal_df(
        store.spark, rows, "mart string, status string, attempt int"
    )


def write_marts(
    raw: Mapping[str, DataFrame],
    store: TableStore,
    selection: Collection[str] = MARTS,
    run_id: str | None = None,
    should_stop: Callable[[], bool] = lambda: False,
) -> Warehouse:
    """Build the selected marts and overwrite them in `store`. Other marts are read as stored, even if stale.

    Each mart is committed atomically with its 'finished' record. Calling again with the same `run_id`
    therefore builds only the remaining marts, from the source version that the run started with. If that
    version is unavailable, e.g. because exports were replaced, SourceChanged is raised. `should_stop` is
    checked before each mart starts, so that a build can stop gracefully, e.g. when its batch window ends.
    """
    if unknown := set(selection) - set(MODELS):
        raise ValueError(f"no such models: {', '.join(sorted(unknown))}")
    run_id = run_id or uuid.uuid4().hex
    raw, source_identity = _resolve_pinned_source(raw, store, run_id)
    pending_marts = [
        mart
        for mart in MARTS
        if mart in selection and mart not in get_finished_marts(store, run_id)
    ]
    # Both fact tables and their tests share the same join. It is staged once and never committed.
    builds_both_facts = {"fct_orders", "fct_order_items"} <= set(pending_marts)
    models = Warehouse(
        raw,
        store,
        lambda name, df: (
            store.stage(name, df).read(store.spark) if builds_both_facts else df
        ),
    )
    attempt = 1 + max(
        (record["attempt"] for record in _records(store, run_id).values()), default=0
    )

    def make_status_records(
        status: str, *marts: str, **extra_fields: list[str]
    ) -> dict[str, dict]:
        record = {
            "run_id": run_id,
            "attempt": attempt,
            "status": status,
            "source": source_identity,
            **extra_fields,
        }
        return {f"build:{mart}": record for mart in marts}

    def build_mart(mart: str) -> None:
        if should_stop():
            raise BuildStopped(f"run {run_id} stopped before {mart}")
        try:
            df = models.build(mart)
            # Sorted files enable data skipping for date-range reports, and sorting within partitions needs no shuffle.
            table = store.stage(
                mart,
                df.sortWithinPartitions(ORDER_DATE) if mart == "fct_orders" else df,
            )
        except Exception:
            store.commit({}, make_status_records("failed", mart))
            raise
        store.commit(
            {mart: table},
            make_status_records("finished", mart, folders=list(table.folders)),
        )
        log.info("run %s, attempt %d: finished %s", run_id, attempt, mart)

    if pending_marts:
        models.open_sources(pending_marts)
        store.commit({}, make_status_records("pending", *pending_marts))
    for layer in (STAR_SCHEMA, REPORTING_MARTS):
        run_concurrently(
            store.spark, build_mart, [mart for mart in layer if mart in pending_marts]
        )
    return models
