"""The command line. A job that is refused by its checks exits with status 1, for schedulers to act on."""

import argparse
import importlib
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ordermart.ingest.deliveries import MISSING_FILE, Delivery, full_refresh
from ordermart.ingest.replication import copy_database
from ordermart.models.warehouse import (
    MARTS,
    MODELS,
    Warehouse,
    compute_mart_stats,
    register_views,
)
from ordermart.plans.audit import (
    Audit,
    audit_models,
    summarize_rebuild,
    rebuild_selected,
)
from ordermart.plans.build import write_marts
from ordermart.plans.incremental import LOOKUP_SORT_KEYS, ORDER_FACT, customer_summary
from ordermart.plans.preview import preview_changes
from ordermart.plans.publish import Destination, audit_and_publish, sync_and_publish
from ordermart.quality.source_checks import validate_database, validate_source
from ordermart.reports.dashboard import MEASURES, compute_dashboard_measure
from ordermart.session import build_session
from ordermart.sources.database import Database
from ordermart.sources.exports import Exports, register_exports
from ordermart.sources.logs import stream_both_logs
from ordermart.sources.schemas import ORDERS
from ordermart.streaming.sync import sync_incremental

QUERY_PACKAGES = (
    "ingest",
    "streaming",
    "models",
    "quality",
    "plans",
    "reports",
    "baskets",
    "learning",
)
SUCCESS, REFUSED = 0, 1


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of every package's `queries` module."""
    modules = [
        importlib.import_module(f"ordermart.{package}.queries")
        for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


@dataclass(frozen=True)
class Commands:
    """One method per command, returning its exit status. The docstrings are the help texts."""

    spark: SparkSession
    options: argparse.Namespace

    def load(self) -> int:
        """Load a CSV delivery into the raw tables, all or nothing. Every table needs a file."""
        delivery = Delivery(
            self.spark, self.options.delivery, self.options.empty_missing
        )
        self._show(delivery.summary())
        for file in delivery.files.unmatched_files:
            print(f"not loaded, as it belongs to no table: {file}")
        if full_refresh(delivery, self._destination.raw()):
            return SUCCESS
        if delivery.outcome == MISSING_FILE:
            print(
                f"refused, as there is no file for {', '.join(delivery.missing_tables)}; see --empty-missing"
            )
        else:
            self._show(delivery.faults)
        return REFUSED

    def copy(self) -> int:
        """Copy the source tables from the operational database into the raw tables."""
        copy_database(self._database, self._destination.raw())
        return SUCCESS

    def adopt(self) -> int:
        """Start the raw tables from a folder of Parquet exports, without copying them."""
        register_exports(self._destination.raw(), self.options.exports)
        return SUCCESS

    def sync(self) -> int:
        """Apply the logged changes not yet seen to the raw tables."""
        sync_incremental(
            stream_both_logs(self.spark, self.options.logs), self._destination.raw()
        )
        return SUCCESS

    def validate(self) -> int:
        """Report the source checks. They are advisory, so failures don't change the exit status."""
        self._show(
            validate_database(self.spark, self._database)
            if self.options.url
            else validate_source(self._raw)
        )
        return SUCCESS

    def quarantine(self) -> int:
        """Set aside the source rows that would fail a check; use --kept afterwards to build from the rest."""
        quarantine = self._destination.quarantine()
        quarantine.sort(self._raw)
        self._show(
            quarantine.report()
            .groupBy("table_name", "reason")
            .count()
            .orderBy("table_name", "reason")
        )
        return SUCCESS

    def build(self) -> int:
        """Build the candidate marts. Repeat a --run-id to resume a build that stopped."""
        store = self._destination.candidate()
        write_marts(self._raw, store, run_id=self.options.run_id)
        self._show(compute_mart_stats(store))
        return SUCCESS

    def rebuild(self) -> int:
        """Rebuild and test only the named models, from the other marts as they are stored."""
        store = self._destination.candidate()
        audit = rebuild_selected(self._raw, store, self.options.models)
        self._show(summarize_rebuild(store, audit))
        return self._verdict(audit)

    def test(self) -> int:
        """Run all rules on the views and the candidate marts, and store the report."""
        store = self._destination.candidate()
        return self._verdict(audit_models(Warehouse(self._raw, store), store))

    def preview(self) -> int:
        """List the rows that publishing the candidate marts would insert, delete and update."""
        stores = self._destination
        self._show(
            preview_changes(stores.published(), stores.candidate(), stores.preview())
        )
        return SUCCESS

    def publish(self) -> int:
        """Build and test the marts, and show them to readers only if every rule passes."""
        return self._verdict(
            audit_and_publish(
                self._raw, self._destination, run_id=self.options.run_id
            ).audit
        )

    def run(self) -> int:
        """Sync, build, test and publish, retrying a failed step twice."""
        outcome = sync_and_publish(
            self.options.logs,
            self._destination,
            self.options.label,
            self.options.quarantine,
        )
        return self._verdict(outcome.audit)

    def update(self) -> int:
        """Bring the candidate order fact and customer summary up to date, recomputing only what changed."""
        raw = self._destination.raw()
        marts = self._destination.candidate()
        raw.sort(LOOKUP_SORT_KEYS)
        ORDER_FACT.update(raw, marts)
        customer_summary().update(marts, marts)
        return SUCCESS

    def restore(self) -> int:
        """Show readers the marts of an earlier publication again."""
        self._destination.restore(self.options.version)
        return SUCCESS

    def unused(self) -> int:
        """List the data folders that are no longer needed. They are safe to remove while no job runs."""
        for folder in self._destination.unused_folders(self.options.keep):
            print(folder)
        return SUCCESS

    def report(self) -> int:
        """Show a dashboard measure of the published marts."""
        self._show(
            compute_dashboard_measure(
                self._destination.published(), self.options.measure
            )
        )
        return SUCCESS

    def sql(self) -> int:
        """Run SQL on the staging and intermediate views and the published marts."""
        published = self._destination.published()
        register_views(Warehouse(self._raw))
        register_views(published, [mart for mart in MARTS if mart in published])
        self._show(self.spark.sql(self.options.statement))
        return SUCCESS

    def query(self) -> int:
        """Run any job or analysis directly on a folder of Parquet exports."""
        function = discover_queries()[self.options.name]
        given = {
            name: getattr(self.options, name)
            for name in ("output", "cutoff")
            if getattr(self.options, name)
        }
        if unsupported := set(given) - set(inspect.signature(function).parameters):
            raise SystemExit(
                f"{self.options.name} has no use for --{unsupported.pop()}"
            )
        result = function(self.spark, self.options.exports, **given)
        if self.options.save:
            result.write.parquet(self.options.save)
        else:
            self._show(result)
        return SUCCESS

    @property
    def _destination(self) -> Destination:
        return Destination(self.spark, self.options.warehouse)

    @property
    def _database(self) -> Database:
        properties = (
            json.loads(self.options.properties.read_text())
            if self.options.properties
            else {}
        )
        return Database(
            self.options.url,
            self.options.schema,
            properties,
            {ORDERS.name: self.options.orders_table},
        )

    @property
    def _raw(self) -> Mapping[str, DataFrame]:
        if self.options.exports:
            return Exports(self.spark, self.options.exports)
        return (
            self._destination.quarantine().kept
            if self.options.kept
            else self._destination.raw()
        )

    def _show(self, result: DataFrame) -> None:
        result.show(self.options.rows, truncate=False)

    def _verdict(self, audit: Audit) -> int:
        self._show(audit.model_status().orderBy("model"))
        if audit.passed:
            return SUCCESS
        self._show(audit.report.filter("failures > 0"))
        return REFUSED


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ordermart", description="Order analytics for an online marketplace."
    )
    parser.add_argument(
        "--master", help="where Spark runs, unless spark-submit says so"
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="how many rows of a result to print"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        method: Callable, warehouse: bool = True, reads_raw: bool = False
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            method.__name__, help=method.__doc__, description=method.__doc__
        )
        sub.set_defaults(method=method)
        if warehouse:
            sub.add_argument(
                "warehouse",
                help="folder of the raw tables and the candidate and published marts",
            )
        if reads_raw:
            source = sub.add_mutually_exclusive_group()
            source.add_argument(
                "--exports",
                help="read this folder of Parquet exports instead of the raw tables",
            )
            source.add_argument(
                "--kept",
                action="store_true",
                help="read the rows that passed quarantine instead",
            )
        return sub

    load = command(Commands.load)
    load.add_argument(
        "delivery", help="folder with <table>.csv files or <table>/ folders"
    )
    load.add_argument(
        "--empty-missing",
        action="store_true",
        help="empty the tables that have no file",
    )
    copy = command(Commands.copy)
    validate = command(Commands.validate, reads_raw=True)
    copy.add_argument("url", help="JDBC address of the database")
    validate.add_argument(
        "--database", dest="url", help="check the database at this JDBC address instead"
    )
    for sub in (copy, validate):
        sub.add_argument("--schema", help="database schema that holds the tables")
        sub.add_argument(
            "--orders-table",
            default=ORDERS.name,
            help="the database's name for the orders",
        )
        sub.add_argument(
            "--properties",
            type=Path,
            help="JSON file of connection properties, such as the login",
        )
    command(Commands.adopt).add_argument(
        "exports", help="folder of <table>.parquet exports"
    )
    sync = command(Commands.sync)
    for method in (Commands.quarantine, Commands.test):
        command(method, reads_raw=True)
    for method in (Commands.build, Commands.publish):
        command(method, reads_raw=True).add_argument(
            "--run-id", help="name under which progress is recorded"
        )
    command(Commands.rebuild, reads_raw=True).add_argument(
        "models", nargs="+", choices=MODELS, metavar="model"
    )
    run = command(Commands.run)
    run.add_argument(
        "--label",
        default="sync",
        help="change it to rebuild although no data has changed",
    )
    run.add_argument(
        "--quarantine",
        action="store_true",
        help="set bad source rows aside and publish the rest",
    )
    for sub in (sync, run):
        sub.add_argument(
            "logs", help="folder with order_changes.parquet and detail_changes.parquet"
        )
    command(Commands.update)
    command(Commands.restore).add_argument(
        "version", type=int, help="number of the publication, from 1"
    )
    command(Commands.unused).add_argument(
        "--keep", type=int, default=3, help="publications to keep restorable"
    )
    command(Commands.report).add_argument("measure", choices=MEASURES)
    command(Commands.sql, reads_raw=True).add_argument("statement")
    query = command(Commands.query, warehouse=False)
    query.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query.add_argument("exports", help="folder of <table>.parquet exports")
    query.add_argument(
        "--output", help="folder in which the job keeps its tables or model"
    )
    query.add_argument(
        "--cutoff", type=date.fromisoformat, help="date before which a model learns"
    )
    query.add_argument(
        "--save", help="new folder to write the result to, instead of printing it"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ordermart").setLevel(logging.INFO)
    return options.method(Commands(build_session(options.master), options))
