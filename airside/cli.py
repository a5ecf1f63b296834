"""The command line: one subcommand per job, for a scheduler or for ``spark-submit``."""

import argparse
import datetime
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from airside.analytics import dashboard, report
from airside.analytics.airlines import MIN_FLIGHTS
from airside.analytics.selection import Selection
from airside.catalog import QUERIES
from airside.model import HOME_AIRPORTS, POLLS, SILVER_SCHEMA
from airside.plans import (
    end_to_end,
    landing,
    name_keyed,
    refresh,
    repair,
    scheduled,
    silver,
    star,
    warehouse,
)
from airside.quality import constraints
from airside.session import build_session
from airside.sources import storage
from airside.sources.bucket import read_source
from airside.sources.star import read_star
from airside.streaming import cancellations, ingest, runner, upserts, windows

MAX_DISPLAY_ROWS = 50

# Incremental job -> the schema of the table that it follows, and the function that catches up.
INCREMENTAL_JOBS = {
    "silver": (POLLS, upserts.update_silver),
    "monthly-kpis": (POLLS, upserts.update_monthly_kpis),
    "load": (POLLS, windows.update_load),
    "cancellations": (POLLS, cancellations.update_cancellations),
    "hourly-departures": (SILVER_SCHEMA, windows.update_hourly_departures),
}

Job = Callable[[SparkSession, argparse.Namespace], int | None]


def _show(rows: DataFrame) -> None:
    rows.show(MAX_DISPLAY_ROWS, truncate=False)


def _build_selection(given: argparse.Namespace) -> Selection:
    return Selection(
        **{field.name: vars(given)[field.name] for field in fields(Selection)}
    )


def _land(spark: SparkSession, given: argparse.Namespace) -> None:
    """Copy the source's objects into the Bronze folder, skipping those already there."""
    scope = landing.Scope(
        given.prefix, target_prefix=given.target_prefix, limit=given.limit
    )
    objects = landing.select_source_objects(read_source(spark, given.source), scope)
    if given.dry_run:
        _show(landing.dry_run(objects))
    else:
        landing.land(objects, given.bronze, given.journal, given.overwrite)


def _clean(spark: SparkSession, given: argparse.Namespace) -> None:
    """Turn a folder of raw JSON files into the Silver table."""
    silver.build_silver(
        spark, given.bronze, given.silver, given.quarantine, given.export
    )


def _upsert(spark: SparkSession, given: argparse.Namespace) -> None:
    """Merge a Parquet table of polls into the Silver table."""
    silver.upsert_polls(
        spark.read.schema(POLLS).parquet(given.polls), given.silver, given.changes
    )


def _star(spark: SparkSession, given: argparse.Namespace) -> None:
    """Build the star schema from Silver."""
    build = star.build_star_in_file_order if given.file_order else star.build_star
    build(spark, given.silver, given.gold)


def _marts(spark: SparkSession, given: argparse.Namespace) -> None:
    """Build the name-keyed Gold layout and its four marts from Silver."""
    _show(name_keyed.build_gold_layer(spark, given.silver, given.gold))


def _publish(spark: SparkSession, given: argparse.Namespace) -> None:
    """Copy every Gold table into the warehouse and confirm that it arrived whole."""
    _show(warehouse.publish(spark, given.gold, given.warehouse))


def _export(spark: SparkSession, given: argparse.Namespace) -> None:
    """Write every Gold table as CSV, for tools that don't read Parquet."""
    warehouse.export_csv(spark, given.gold, given.output)


def _refresh(spark: SparkSession, given: argparse.Namespace) -> None:
    """Reload Silver's days into the warehouse, under stable dimension ids."""
    refresh.refresh_star(spark, given.silver, given.warehouse, given.since)


def _run(spark: SparkSession, given: argparse.Namespace) -> None:
    """Run every layer in order, from the source to the warehouse."""
    run = end_to_end.run_all_layers(
        read_source(spark, given.source), given.lake, given.prefix
    )
    _show(run.published)


def _update(spark: SparkSession, given: argparse.Namespace) -> None:
    """Carry only the source's new files through every layer, and show what that changed."""
    update = scheduled.update_warehouse(
        read_source(spark, given.source), given.lake, given.prefix
    )
    _show(
        scheduled.count_daily_changes(spark, given.lake, update).filter(
            "inserted + replaced > 0"
        )
    )


def _report(spark: SparkSession, given: argparse.Namespace) -> None:
    """Write the tables behind the eight traffic charts and the KPI row, from Silver or a star."""
    settings = (
        given.airports or HOME_AIRPORTS,
        given.min_flights,
        _build_selection(given),
    )
    report.write_traffic_report(spark, given.input, given.output, *settings)


def _kpis(spark: SparkSession, given: argparse.Namespace) -> None:
    """Show a star's flights, cancellations and their rate under any filters."""
    chosen = {"chosen": _build_selection(given)}
    airports = given.airports or HOME_AIRPORTS
    _show(
        dashboard.compute_filtered_kpis(read_star(spark, given.gold), chosen, airports)
    )


def _charts(spark: SparkSession, given: argparse.Namespace) -> None:
    """Write the table behind all of a star's dashboard charts under any filters."""
    chosen = {"chosen": _build_selection(given)}
    airports = given.airports or HOME_AIRPORTS
    charts = dashboard.build_filtered_charts(
        read_star(spark, given.gold), chosen, airports
    )
    storage.stored(charts.drop("selection"), given.output)


def _check(spark: SparkSession, given: argparse.Namespace) -> int:
    """Check a star against its model; the exit status is 1 if a rule is broken."""
    stored = read_star(spark, given.gold)
    checks = (
        constraints.unique_keys,
        constraints.foreign_keys,
        constraints.column_rules,
    )
    broken = [
        rule
        for check in checks
        for rule in check(stored).filter("NOT passed").collect()
    ]
    for rule in broken:
        print(rule.asDict())
    return 1 if broken else 0


def _repair(spark: SparkSession, given: argparse.Namespace) -> None:
    """Write a copy of a star in which every key is unique and every id leads somewhere."""
    repair.repair_star(spark, given.gold, given.output)


def _ingest(spark: SparkSession, given: argparse.Namespace) -> None:
    """Append the records of newly landed files to a Bronze table."""
    ingest.ingest_new_files(spark, given.landing, given.output)


def _follow(spark: SparkSession, given: argparse.Namespace) -> None:
    """Bring a table up to date with the files that a growing Parquet table has gained."""
    schema, update = INCREMENTAL_JOBS[given.job]
    update(runner.stream_table(spark, given.table, schema), given.output)


def _query(spark: SparkSession, given: argparse.Namespace) -> None:
    """Run a ready-made query on a data folder; store its result or show the first rows."""
    result = QUERIES[given.name](spark, given.data)
    if given.output:
        result.write.mode("overwrite").parquet(given.output)
    else:
        _show(result)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands; each names its job in ``run``, and its ``paths``."""
    parser = argparse.ArgumentParser(
        "airside", description="A flight-traffic warehouse on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(job: Job, *paths: str) -> argparse.ArgumentParser:
        summary = inspect.getdoc(job)
        options = commands.add_parser(
            job.__name__.lstrip("_"), help=summary, description=summary
        )
        options.set_defaults(run=job, paths=paths)
        for path in paths:
            options.add_argument(f"--{path}", required=True, metavar="PATH")
        return options

    land = command(_land, "source", "bronze", "journal")
    land.add_argument(
        "--prefix", default="", help="take the objects whose name starts with this"
    )
    land.add_argument(
        "--target-prefix", default="", help="land them under this subfolder"
    )
    land.add_argument(
        "--limit", type=int, help="take only the first objects, for a trial"
    )
    land.add_argument(
        "--overwrite", action="store_true", help="copy those present once more"
    )
    land.add_argument(
        "--dry-run", action="store_true", help="only count and preview them"
    )

    clean = command(_clean, "bronze", "silver", "quarantine")
    clean.add_argument("--export", metavar="PATH", help="also write Silver as CSV")
    command(_upsert, "polls", "silver", "changes")
    gold = command(_star, "silver", "gold")
    gold.add_argument(
        "--file-order", action="store_true", help="number by one CSV file's order"
    )
    command(_marts, "silver", "gold")
    command(_publish, "gold", "warehouse")
    command(_export, "gold", "output")
    refresh = command(_refresh, "silver", "warehouse")
    refresh.add_argument(
        "--since", type=datetime.date.fromisoformat, help="first day to reload"
    )
    for run in (command(job, "source", "lake") for job in (_run, _update)):
        run.add_argument(
            "--prefix", default="", help="take the objects whose name starts so"
        )

    traffic = command(_report, "input", "output")
    traffic.add_argument(
        "--min-flights", type=int, default=MIN_FLIGHTS, help="to rank an airline"
    )
    for filtered in (
        traffic,
        command(_kpis, "gold"),
        command(_charts, "gold", "output"),
    ):
        for name in (field.name for field in fields(Selection)):
            kind = int if name in ("years", "months") else str
            filtered.add_argument(
                f"--{name.replace('_', '-')}", nargs="+", type=kind, default=()
            )
    command(_check, "gold")
    command(_repair, "gold", "output")

    command(_ingest, "landing", "output")
    command(_follow, "table", "output").add_argument("job", choices=INCREMENTAL_JOBS)

    query = command(_query, "data")
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument(
        "--output", metavar="PATH", help="write the whole result here as Parquet"
    )
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}: {inspect.getdoc(job)}" for name, job in QUERIES.items()
    )
    return parser


def _validate_output_paths(spark: SparkSession, given: argparse.Namespace) -> None:
    """A job's first path is its input, which no output may hold; a lake is only added to."""
    names = [name for name in (*given.paths, "output") if name != "lake"]
    source, *outputs = map(vars(given).get, names)
    for output in filter(None, outputs):
        storage.validate_no_overlap(spark, source, output)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run the job that the arguments name, and return the exit status."""
    given = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("airside").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    _validate_output_paths(spark, given)
    return given.run(spark, given) or 0
