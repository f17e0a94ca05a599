"""Load, repair, export and inspect monthly taxi-trip files."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tripdock.audits import deliveries as delivery_audits
from tripdock.audits import queries as audit_queries
from tripdock.models import queries as model_queries
from tripdock.plans import (
    compact,
    explore,
    export,
    history,
    ingest,
    load,
    lookup,
    publish,
    quarantine,
    unload,
)
from tripdock.reports import queries as report_queries
from tripdock.schema import DEFAULT_CHUNK_SIZE, TRIP_CSV_SCHEMA, CsvSchema
from tripdock.session import create_local_dataframe
from tripdock.sinks.catalog import CatalogDatabase
from tripdock.sinks.connect import open_database
from tripdock.sinks.database import Database
from tripdock.sinks.jdbc import JdbcDatabase, JdbcSettings
from tripdock.sources import queries as source_queries
from tripdock.sources.folders import list_folder_texts
from tripdock.sources.monthly import Deliveries
from tripdock.sources.text_files import read_lines
from tripdock.streaming.load import load_arriving_files
from tripdock.streaming.runner import StreamRun

QUERIES = {
    name: query
    for module in (source_queries, audit_queries, report_queries, model_queries)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then show its result or write it to ``--output``."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tripdock").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"tripdock {args.command}")
    if getattr(args, "database", None):
        # Without a metastore, the catalog would forget its tables when the command ends.
        builder = builder.enableHiveSupport()
    result = args.run(SparkSession.getActiveSession() or builder.getOrCreate(), args)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=80)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Replace a table by one month of trips, then refresh the zone table."""
    month = (args.year, args.month, args.target_table, args.chunksize)
    return ingest.ingest(
        _database(spark, args),
        _deliveries_from_args(args),
        args.zones,
        *month,
        strict=args.strict,
    )


def _resume(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add the rows of a month that its table still lacks."""
    return load.resume_month(
        _database(spark, args),
        _deliveries_from_args(args),
        args.year,
        args.month,
        args.target_table,
    ).files


def _explore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Inspect a month and rehearse its load into a new table."""
    month = (args.year, args.month, args.target_table, [args.chunksize])
    return explore.explore_and_load(
        _database(spark, args), _deliveries_from_args(args), *month
    ).chunks


def _backfill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load many months into a history table, file by file."""
    return history.backfill(
        _database(spark, args),
        _deliveries_from_args(args),
        args.target_table,
        args.period,
    ).report.files


def _merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge new editions of loaded files into a history table, and give the change log."""
    return history.merge_republished_files(
        _database(spark, args), _deliveries_from_args(args), args.target_table
    )


def _repair(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Remove replayed rows from a history table, and give the rows that had copies."""
    return history.deduplicate_table(_database(spark, args), args.target_table).filter(
        "copies > 1"
    )


def _quarantine(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load all months record by record, and give the records that were set aside."""
    database = _database(spark, args)
    quarantine.load_with_quarantine(
        database, _deliveries_from_args(args), args.target_table, args.quarantine_table
    )
    return database.read(args.quarantine_table)


def _release(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the quarantined records that can be read with the given aliases and formats."""
    database = _database(spark, args)
    return quarantine.release_quarantine(
        database, _schema(args), args.target_table, args.quarantine_table
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load monthly files into a history table as they arrive."""
    database = _database(spark, args)
    run = StreamRun(args.checkpoint, args.interval)
    load_arriving_files(
        database, _deliveries_from_args(args), args.target_table, run
    ).awaitTermination()
    return ingest.table_summary(database, args.target_table)


def _publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Part a history table and the delivered files into clean and rejected trips, and count each status."""
    database = _database(spark, args)
    inputs = (
        database.read(args.history_table),
        _deliveries_from_args(args),
        database.read(args.zone_table),
    )
    done = publish.publish_clean_trips(
        database, *inputs, args.clean_table, args.rejected_table
    )
    return create_local_dataframe(
        spark, sorted(done.trips_by_status.items()), "status string, trips bigint"
    )


def _unload(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write a history table as gzipped monthly CSV files, and give the paths that were left out."""
    return unload.unload_monthly_files(
        _database(spark, args), args.table, args.destination
    ).strays


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge the small files of a partitioned catalog table, and count each partition's files."""
    return compact.compact(
        CatalogDatabase(spark, args.database),
        args.table,
        args.partition_by,
        args.file_rows,
    )


def _validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Check every file below a folder without loading it."""
    return delivery_audits.validate_files(
        read_lines(spark, args.folder, multiline=args.multiline), _schema(args)
    )


def _stamp(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Copy a Parquet table with a month stamped on every row."""
    return export.export_with_month(
        spark.read.parquet(args.source), args.month, args.destination
    )


def _texts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List a folder, or some of its subfolders, with the text of each file."""
    folders = spark.createDataFrame(
        [(name,) for name in args.subfolders or [""]], "folder string"
    )
    return list_folder_texts(args.folder, folders, args.exclude)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run an audit, report or model on the tables of a data folder."""
    return QUERIES[args.name](spark, args.data_dir)


def _deliveries_from_args(args: argparse.Namespace) -> Deliveries:
    return Deliveries(
        args.trips, args.fleet, _schema(args), args.any_depth, args.multiline
    )


def _schema(args: argparse.Namespace) -> CsvSchema:
    tokens = (*TRIP_CSV_SCHEMA.missing_tokens, *args.missing)
    return replace(
        TRIP_CSV_SCHEMA,
        missing_tokens=tokens,
        time_format=args.time_format,
        aliases=dict(args.alias),
    )


def _database(spark: SparkSession, args: argparse.Namespace) -> Database:
    if args.database:
        return open_database(spark, args.database)
    password = args.pg_pass or os.environ.get("PGPASSWORD")
    if args.jdbc_url:
        settings = JdbcSettings(args.jdbc_url, args.pg_user, password)
    else:
        settings = JdbcSettings.postgresql(
            args.pg_host, args.pg_port, args.pg_db, args.pg_user, password
        )
    return JdbcDatabase(spark, replace(settings, connections=args.connections))


def _build_parser() -> argparse.ArgumentParser:
    result, target, spelling, month, history_table, tables = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    result.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    result.add_argument("--rows", type=int, default=20, help="rows to show")

    kind = target.add_mutually_exclusive_group(required=True)
    kind.add_argument("--pg-db", help="a PostgreSQL database")
    kind.add_argument("--jdbc-url", help="a database given by its JDBC URL")
    kind.add_argument("--database", help="a database of the Spark catalog")
    target.add_argument("--pg-host", default="localhost")
    target.add_argument("--pg-port", type=int, default=5432)
    target.add_argument("--pg-user")
    target.add_argument(
        "--pg-pass", help="defaults to the environment variable PGPASSWORD"
    )
    target.add_argument(
        "--connections",
        type=int,
        default=JdbcSettings.connections,
        help="parallel JDBC writers",
    )

    spelling.add_argument(
        "--alias",
        action="append",
        default=[],
        nargs=2,
        metavar=("OTHER", "NAME"),
        help="read header OTHER as NAME",
    )
    spelling.add_argument(
        "--time-format",
        help='also accept times like this, such as "MM/dd/yyyy HH:mm:ss"',
    )
    spelling.add_argument(
        "--missing",
        action="append",
        default=[],
        help="also read this as null; may be repeated",
    )
    spelling.add_argument(
        "--multiline", action="store_true", help="allow line breaks in quoted fields"
    )

    layout = argparse.ArgumentParser(add_help=False, parents=[spelling])
    layout.add_argument(
        "--fleet",
        action="append",
        default=[],
        help="read only this fleet; may be repeated",
    )
    layout.add_argument(
        "--any-depth",
        action="store_true",
        help="take monthly files from the top folder and all below",
    )
    source = argparse.ArgumentParser(add_help=False, parents=[layout])
    source.add_argument(
        "--trips",
        required=True,
        help="the folder or URL under which the fleets' folders lie",
    )

    month.add_argument("--year", type=int, default=load.DEFAULT_YEAR)
    month.add_argument("--month", type=int, default=load.DEFAULT_MONTH)
    month.add_argument("--target-table", default=load.TRIP_TABLE)
    month.add_argument(
        "--chunksize",
        type=int,
        default=DEFAULT_CHUNK_SIZE,
        help="rows per batch of inserts",
    )
    history_table.add_argument("--target-table", default=history.HISTORY_TABLE)
    tables.add_argument(
        "--target-table", required=True, help="the table for good records"
    )
    tables.add_argument("--quarantine-table", default=quarantine.QUARANTINE_TABLE)

    parser = argparse.ArgumentParser(prog="tripdock", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def add(run: Callable, *shared: argparse.ArgumentParser) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, parents=[*shared, result]
        )
        command.set_defaults(run=run)
        return command

    command = add(_ingest, source, month, target)
    command.add_argument(
        "--zones", required=True, help="the path or URL of the zone file"
    )
    command.add_argument(
        "--strict",
        action="store_true",
        help="fail, and change nothing, if any file is unsound",
    )

    add(_resume, source, month, target)
    add(_explore, source, month, target)

    command = add(_backfill, source, history_table, target)
    command.add_argument(
        "--period", action="append", help="load only this YYYY-MM; may be repeated"
    )

    add(_merge, source, history_table, target)
    add(_repair, history_table, target)
    add(_quarantine, source, tables, target)
    add(_release, spelling, tables, target)

    command = add(_stream, layout, target)
    command.add_argument("trips", help="the folder under which the fleets' folders lie")
    command.add_argument(
        "--target-table",
        required=True,
        help="a new checkpoint starts this table afresh",
    )
    command.add_argument(
        "--checkpoint", required=True, help="a shared folder for the stream's progress"
    )
    command.add_argument(
        "--interval",
        help='keep running, with a batch every so often, such as "1 minute"',
    )

    command = add(_publish, source, target)
    command.add_argument("--history-table", default=history.HISTORY_TABLE)
    command.add_argument("--zone-table", default=lookup.LOOKUP_TABLE)
    command.add_argument("--clean-table", default=publish.CLEAN_TABLE)
    command.add_argument("--rejected-table", default=publish.REJECTED_TABLE)

    command = add(_unload, target)
    command.add_argument("destination", help="the folder that holds the exports")
    command.add_argument("--table", default=history.HISTORY_TABLE)

    command = add(_compact)
    command.add_argument(
        "--database", required=True, help="a database of the Spark catalog"
    )
    command.add_argument("--table", required=True)
    command.add_argument("--partition-by", default="period")
    command.add_argument(
        "--file-rows",
        type=int,
        default=compact.MAX_ROWS_PER_FILE,
        help="the most rows in a data file",
    )

    add(_validate, spelling).add_argument("folder")

    command = add(_stamp)
    command.add_argument("month", type=int)
    command.add_argument("source")
    command.add_argument("destination")

    command = add(_texts)
    command.add_argument("folder")
    command.add_argument("subfolders", nargs="*")
    command.add_argument(
        "--exclude",
        action="append",
        default=[],
        help="leave out this name; may be repeated",
    )

    command = add(_query)
    command.add_argument("name", choices=sorted(QUERIES))
    command.add_argument("data_dir")
    return parser
