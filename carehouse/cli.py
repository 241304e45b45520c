"""Command-line interface: `python -m carehouse <command>`."""

from __future__ import annotations

import argparse
import os
from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from carehouse.model.operational import OPERATIONAL_TABLES, WAREHOUSE_SOURCES
from carehouse.operators.constraints import enforce_constraints
from carehouse.plans.export import export_tables
from carehouse.plans.federation import run_federated_query
from carehouse.plans.inbox import process_inbox
from carehouse.plans.ingest import OperationalStore, load_summary
from carehouse.plans.nightly import refresh_reports
from carehouse.plans.parallel import parallel_map
from carehouse.plans.publication import publish_warehouse
from carehouse.plans.repair import repair_duplicates
from carehouse.plans.reports import build_standard_reports
from carehouse.plans.star import PreviewStarSchema
from carehouse.plans.synthetic import SyntheticDataGenerator
from carehouse.plans.warehouse import Warehouse
from carehouse.plans.warehouse_load import ReloadMode, load_warehouse
from carehouse.quality import load_audits
from carehouse.quality.warehouse_checks import compute_foreign_key_coverage
from carehouse.session import build_session
from carehouse.sources.folders import materialize
from carehouse.sources.parquet import read_tables
from carehouse.sources.remote import attach_schema

AUDITS = {
    "rejects": lambda star: load_audits.find_rejected_rows(star.staging),
    "billing": load_audits.reconcile_billing,
    "feedback": load_audits.find_feedback_fanout,
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    options.command(build_session(options.master), options)


def _generate_data(spark: SparkSession, options: argparse.Namespace) -> None:
    """Generate a delivery of synthetic CSV files."""
    row_counts = {table.name: options.rows for table in OPERATIONAL_TABLES}
    tables = SyntheticDataGenerator(spark, options.seed, options.today).hospital(
        row_counts
    )
    export_tables(spark, tables, options.folder)


def _load_csv(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a folder's new CSV files into the operational tables and report the outcomes."""
    store = OperationalStore(spark, options.store)
    if options.adopt:
        store.adopt(options.adopt)
    elif options.initial:
        store.create(read_tables(spark, options.initial, OPERATIONAL_TABLES))
    _process_rejects(store, options.day, options)
    load_summary(store).orderBy("table_name").show(truncate=False)


def _process_rejects(
    store: OperationalStore, delivery_date: date, options: argparse.Namespace
) -> None:
    paths_by_table = defaultdict(list)
    for table, _, path in (entry.partition("=") for entry in options.map):
        paths_by_table[table].append(path)
    file_outcomes = process_inbox(
        options.delivery, store, delivery_date, paths_by_table or None
    )
    file_outcomes.groupBy("outcome").count().orderBy("outcome").show()
    skipped_files = file_outcomes.filter("outcome IN ('unmapped', 'rejected')")
    skipped_files.select("filename", "tablename", "outcome").orderBy("filename").show(
        truncate=False
    )
    rejected_files = store.rejected_files.read()
    rejected_files.filter(rejected_files.delivered == delivery_date).drop("batch").show(
        truncate=False
    )


def _load_warehouse(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the warehouse from the operational tables."""
    sources = _read_sources(spark, options)
    if options.database:
        # Snapshot the sources: a live database may change, and some tables are read more than once.
        names = [table.name for table in WAREHOUSE_SOURCES]
        sources = dict(
            zip(
                names,
                parallel_map(spark, materialize, [sources[name] for name in names]),
            )
        )
    load_warehouse(
        spark, sources, options.warehouse, options.as_of, ReloadMode(options.reload)
    )


def _check_constraints(spark: SparkSession, options: argparse.Namespace) -> None:
    """Validate the warehouse's key, not-null and length constraints; fail on any violation."""
    warehouse = Warehouse(spark, options.warehouse)
    parallel_map(
        spark,
        lambda table: enforce_constraints(warehouse.read(table), table),
        warehouse.stored,
    )
    coverage = materialize(compute_foreign_key_coverage(warehouse))
    coverage.orderBy("table_name", "key_column").show(truncate=False)
    if not coverage.filter("dangling_keys > 0").isEmpty():
        raise SystemExit("the warehouse has dangling keys")


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the first rows of the four standard reports."""
    warehouse = Warehouse(spark, options.warehouse)
    for name, df in build_standard_reports(
        _read_sources(spark, options), warehouse, options.as_of
    ).items():
        print(name)
        df.show(options.rows, truncate=False)


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the operational tables as CSV files."""
    export_tables(spark, _read_sources(spark, options), options.folder)


def _run_nightly(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a delivery, update the warehouse and store the four reports."""
    store = OperationalStore(spark, f"{options.location}/operational")
    _process_rejects(store, options.as_of.date(), options)
    refresh_reports(store, options.location, options.as_of)


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a SQL statement on dwh.<table>, operational.<table> and a database's source_<table>."""
    remote_args = options.database, options.schema, _get_credentials("SOURCE")
    result = run_federated_query(
        spark, options.statement, options.warehouse, options.store, *remote_args
    )
    _output_result(result, options)


def _allow_specialties(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add specialties to the allow-list. The next load backfills their doctors and earlier rows."""
    warehouse = Warehouse(spark, options.warehouse)
    warehouse.allow_specialties(options.specialties)
    print(*warehouse.allowed_specialties(), sep="\n")


def _audit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the source data that a warehouse drops or duplicates, using its own allow-list."""
    warehouse = Warehouse(spark, options.warehouse)
    star = PreviewStarSchema.for_warehouse(
        warehouse, _read_sources(spark, options), options.as_of
    )
    _output_result(AUDITS[options.audit](star), options)


def _repair(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a copy of a warehouse with duplicate patients and fanned-out rows removed."""
    repair_duplicates(Warehouse(spark, options.warehouse), options.repaired)


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Sync the warehouse to a schema in a relational database."""
    publish_warehouse(
        spark,
        options.warehouse,
        options.url,
        options.schema,
        _get_credentials("TARGET"),
    )


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a built-in job, such as quality.duplicate_bills, on a folder of Parquet tables."""
    module_name, _, job_name = options.name.partition(".")
    job = getattr(import_module(f"carehouse.queries.{module_name}"), job_name)
    _output_result(job(spark, options.folder), options)


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.out:
        result.write.parquet(options.out)
    else:
        result.show(truncate=False)


def _read_sources(
    spark: SparkSession, options: argparse.Namespace
) -> Mapping[str, DataFrame]:
    if options.store:
        return OperationalStore(spark, options.store).sources()
    if options.parquet:
        return read_tables(spark, options.parquet, OPERATIONAL_TABLES)
    return attach_schema(
        spark, options.database, options.schema, _get_credentials("SOURCE")
    )


def _get_credentials(prefix: str) -> dict[str, str]:
    """Read credentials from the environment, because other users can see command-line arguments."""
    env_vars = {
        option: f"CAREHOUSE_{prefix}_{option.upper()}"
        for option in ("user", "password")
    }
    return {
        option: os.environ[name]
        for option, name in env_vars.items()
        if name in os.environ
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="carehouse")
    parser.add_argument("--master", help="Spark master; by default the launcher's")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    as_of_args = argparse.ArgumentParser(add_help=False)
    as_of_args.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="run time; default now",
    )
    source_args = argparse.ArgumentParser(add_help=False)
    source_group = source_args.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--store", help="operational tables written by load-csv")
    source_group.add_argument("--parquet", help="folder of <table>.parquet")
    source_group.add_argument("--database", help="JDBC URL or catalog name")
    source_args.add_argument("--schema", default="public", help="schema of --database")
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--out", help="new folder for the whole result; else its top is shown"
    )
    mapping_args = argparse.ArgumentParser(add_help=False)
    mapping_args.add_argument(
        "--map",
        action="append",
        default=[],
        metavar="TABLE=PATH",
        help="a file, folder or pattern in the delivery; without any, file names tell the tables",
    )

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(command=handler)
        return subparser

    generate_parser = add_command("invent", _generate_data)
    generate_parser.add_argument("folder")
    generate_parser.add_argument("--rows", type=int, default=100, help="rows per table")
    generate_parser.add_argument("--seed", type=int, default=0)
    generate_parser.add_argument(
        "--today", type=date.fromisoformat, default=date.today()
    )

    csv_parser = add_command("load-csv", _load_csv, mapping_args)
    csv_parser.add_argument("delivery")
    csv_parser.add_argument("store")
    csv_parser.add_argument(
        "--day", type=date.fromisoformat, default=date.today(), help="day of delivery"
    )
    bootstrap_group = csv_parser.add_mutually_exclusive_group()
    bootstrap_group.add_argument(
        "--initial", help="folder of <table>.parquet to start missing tables from"
    )
    bootstrap_group.add_argument(
        "--adopt", help="like --initial, but its files are read in place ever after"
    )

    warehouse_parser = add_command(
        "load-warehouse", _load_warehouse, source_args, as_of_args
    )
    warehouse_parser.add_argument("warehouse")
    warehouse_parser.add_argument(
        "--reload",
        choices=[mode.value for mode in ReloadMode],
        default=ReloadMode.INCREMENTAL.value,
    )

    add_command("check", _check_constraints).add_argument("warehouse")

    report_parser = add_command("report", _report, source_args, as_of_args)
    report_parser.add_argument("warehouse")
    report_parser.add_argument("--rows", type=int, default=20)

    add_command("export", _export, source_args).add_argument("folder")

    nightly_parser = add_command("nightly", _run_nightly, as_of_args, mapping_args)
    nightly_parser.add_argument("delivery")
    nightly_parser.add_argument("location")

    sql_parser = add_command("sql", _run_sql, output_args)
    sql_parser.add_argument("statement")
    sql_parser.add_argument("--store")
    sql_parser.add_argument("--warehouse")
    sql_parser.add_argument("--database", help="JDBC URL or catalog name")
    sql_parser.add_argument("--schema", default="public", help="schema of --database")

    allow_parser = add_command("allow", _allow_specialties)
    allow_parser.add_argument("warehouse")
    allow_parser.add_argument("specialties", nargs="*")

    audit_parser = add_command("audit", _audit, source_args, as_of_args, output_args)
    audit_parser.add_argument("audit", choices=AUDITS)
    audit_parser.add_argument("warehouse")

    repair_parser = add_command("repair", _repair)
    repair_parser.add_argument("warehouse")
    repair_parser.add_argument("repaired", help="new location")

    publish_parser = add_command("publish", _publish)
    publish_parser.add_argument("warehouse")
    publish_parser.add_argument("url", help="JDBC URL")
    publish_parser.add_argument("--schema", default="dwh")

    job_parser = add_command("job", _run_job, output_args)
    job_parser.add_argument("name")
    job_parser.add_argument("folder")
    return parser
