"""Write-audit-publish (WAP): readers only ever see a complete set of marts that passed every rule."""

import logging
import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from ordermart.models.warehouse import MARTS, Warehouse
from ordermart.plans.audit import Audit, audit_models
from ordermart.plans.build import get_resumable_sources, write_marts
from ordermart.plans.incremental import get_baseline_versions
from ordermart.quality.catalogue import ALL_RULES
from ordermart.quality.quarantine import Quarantine
from ordermart.quality.rules import Rule
from ordermart.sources.logs import stream_both_logs
from ordermart.sources.store import TableStore
from ordermart.streaming.sync import sync_incremental

log = logging.getLogger(__name__)

Result = TypeVar("Result")

# Approximate number of times a build and its audit scan each raw table.
SCANS_PER_RUN = 5


@dataclass(frozen=True)
class Destination:
    """A warehouse's table stores under one root directory. Each accessor opens a store at its latest commit."""

    spark: SparkSession
    root: str

    def raw(self) -> TableStore:
        """Open the store of replicated source tables."""
        return TableStore(self.spark, f"{self.root}/raw")

    def quarantine(self) -> Quarantine:
        """Open the stores of valid and quarantined source rows."""
        return Quarantine(self.spark, f"{self.root}/quarantine")

    def candidate(self) -> TableStore:
        """Open the store with the latest build's marts, audited or not, and the audit reports of all builds."""
        return TableStore(self.spark, f"{self.root}/candidate")

    def published(self) -> TableStore:
        """Open the reader-facing store, which holds the marts of the latest build that passed its audit."""
        return TableStore(self.spark, f"{self.root}/published")

    def preview(self) -> TableStore:
        """Open the store with the last computed diff between the published and candidate marts."""
        return TableStore(self.spark, f"{self.root}/preview")

    def restore(self, version: int) -> None:
        """Roll back the published marts to an earlier version. Versions start at 1."""
        published = self.published()
        if not 1 <= version <= published.version:
            raise ValueError(
                f"there are {published.version} publications, so none has the number {version}"
            )
        snapshot = published.at(version)
        published.commit(snapshot.tables, snapshot.notes)

    def unused_folders(self, keep_publications: int = 3) -> list[str]:
        """List data folders not needed by any current table, recent published version or upcoming update.

        Nothing is deleted. A running job's uncommitted output is also listed, so only act on the result
        when no job is running.
        """
        published = self.published()
        quarantine = self.quarantine()
        stores = [
            self.raw(),
            self.candidate(),
            self.preview(),
            quarantine.kept,
            quarantine.held,
            published,
        ]
        snapshots = [
            published.at(version)
            for version in range(published.version, 0, -1)[:keep_publications]
        ]
        retained = (
            stores
            + snapshots
            + get_baseline_versions(self.candidate())
            + get_resumable_sources(self.candidate())
        )
        # Match folders by their random names, because different paths can refer to the same location.
        in_use = {
            name
            for store in retained
            for path in store.folders_in_use()
            for name in path.split("/")
        }
        written = [folder for store in stores for folder in store.written_folders()]
        return sorted(
            folder for folder in written if folder.rpartition("/")[2] not in in_use
        )


@dataclass(frozen=True)
class RetryPolicy:
    """Retry settings: at most `times` retries, with exponential backoff starting at `pause_seconds`."""

    times: int = 2
    pause_seconds: float = 5.0

    def run(self, name: str, step: Callable[[], Result]) -> Result:
        """Call `step`, retrying on failure. Raise the last exception once retries are exhausted."""
        for attempt in range(self.times):
            try:
                return step()
            except Exception:
                log.warning(
                    "step %s failed and will be tried again", name, exc_info=True
                )
                time.sleep(self.pause_seconds * 2**attempt)
        return step()


@dataclass(frozen=True)
class PublishResult:
    """The models and audit result of a publish attempt. The marts were published if and only if the audit passed."""

    models: Warehouse
    audit: Audit


def audit_and_publish(
    raw: Mapping[str, DataFrame],
    destination: Destination,
    rules: Sequence[Rule] = ALL_RULES,
    run_id: str | None = None,
    retry: RetryPolicy = RetryPolicy(times=0),
) -> PublishResult:
    """Build candidate marts, audit the written data, and publish all eight atomically if no rule fails.

    Publishing is metadata-only: a single commit points readers at the audited files.
    """
    run_id, candidate = run_id or uuid.uuid4().hex, destination.candidate()
    models = retry.run("build", lambda: write_marts(raw, candidate, run_id=run_id))
    audit = retry.run("test", lambda: audit_models(models, candidate, rules, run_id))
    if audit.passed:
        audited_marts = {mart: candidate.tables[mart] for mart in MARTS}
        retry.run(
            "publish",
            lambda: destination.published().commit(audited_marts, {"run_id": run_id}),
        )
    else:
        log.warning(
            "run %s is not published: %d rules failed", run_id, audit.failed_rule_count
        )
    return PublishResult(models, audit)


def sync_and_publish(
    log_root: str,
    destination: Destination,
    label: str = "sync",
    quarantine: bool = False,
    retry: RetryPolicy = RetryPolicy(),
) -> PublishResult:
    """Run the full pipeline: ingest new changes, rebuild, audit, and publish if every rule passes.

    The run ID combines `label` and the raw store's version, so a restart reuses completed marts unless
    new changes have arrived. Pass a different label to force a rebuild after changing a model.
    With `quarantine`, invalid source rows are quarantined instead of blocking the run.
    """

    def sync() -> TableStore:
        raw = destination.raw()
        sync_incremental(stream_both_logs(destination.spark, log_root), raw)
        raw.compact(SCANS_PER_RUN)
        return raw

    source = retry.run("sync", sync)
    run_id = f"{label}-{source.version}"
    if quarantine:
        quarantine_stores = destination.quarantine()
        retry.run("quarantine", lambda: quarantine_stores.sort(source))
        return audit_and_publish(
            quarantine_stores.kept, destination, run_id=f"{run_id}-kept", retry=retry
        )
    return audit_and_publish(source, destination, run_id=run_id, retry=retry)
