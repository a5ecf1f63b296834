"""The traffic report: source tables for eight charts, and the headline KPIs."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.analytics import report_input
from airside.analytics.airlines import DEFAULT_TOP_N, MIN_FLIGHTS
from airside.analytics.departures import departures, sum_columns, aggregate_departures
from airside.analytics.selection import Selection, with_aircraft_labels
from airside.functions import calendar
from airside.functions.measures import percent
from airside.model import HOME_AIRPORTS
from airside.operators.parallel import parallel_map
from airside.operators.spines import build_label_spine
from airside.sources import csv
from airside.sources.storage import checkpoint_to_shared_folder

log = logging.getLogger(__name__)

KPI_SECTION = "kpi"
KPI_FILE = "kpi_summary.csv"


@dataclass(frozen=True)
class Chart:
    """A chart of one ``measure`` along one ``axis``, limited to the top N values if ``ranked``."""

    section: str
    file: str
    axis: str
    measure: str
    ranked: bool = False


CHARTS = (
    Chart("airport", "departures_by_airport", "airport", "departures"),
    Chart(
        "airport_cancel_rate",
        "cancellation_rate_by_airport",
        "airport",
        "cancelled_pct",
    ),
    Chart("top_airlines", "busiest_airlines", "airline", "departures", ranked=True),
    Chart("month", "departures_by_month", "month", "departures"),
    Chart(
        "airline_cancel_rate",
        "cancelling_airlines",
        "airline",
        "cancelled_pct",
        ranked=True,
    ),
    Chart("season", "departures_by_season", "season", "departures"),
    Chart("weekday", "departures_by_weekday", "weekday", "departures"),
    Chart("airport_delay", "mean_delay_by_airport", "airport", "mean_delay"),
)


def _build_kpi_columns(
    departure_count: Column, cancelled_count: Column, mean_delay: Column
) -> list[Column]:
    return [
        departure_count.alias("total_departures"),
        cancelled_count.alias("total_cancellations"),
        F.bround(percent(cancelled_count, departure_count), 2).alias(
            "overall_cancellation_rate_pct"
        ),
        F.bround(mean_delay, 2).alias("avg_departure_delay_min"),
    ]


def compute_kpi_summary(
    flights: DataFrame, airports: Sequence[str] = HOME_AIRPORTS
) -> DataFrame:
    """Return the headline KPIs as a single row, with the rate and mean rounded half to even."""
    measures = _build_kpi_columns(
        F.count("*"), F.count_if("is_cancelled"), F.avg("dep_delay")
    )
    return departures(flights, airports).agg(*measures)


def write_kpi_summary(kpis: DataFrame, output: str) -> DataFrame:
    """Write the KPI row to one CSV in ``output``; return it checkpointed to avoid recomputation."""
    kpis = checkpoint_to_shared_folder(kpis)
    csv.write_single_csv(kpis, f"{output}/{KPI_FILE}")
    return kpis


def _get_fixed_labels(airports: Sequence[str]) -> dict[str, Sequence[str]]:
    """Return the labels shown even when they have no flights, by axis and in display order."""
    return {
        "airport": airports,
        "season": calendar.SEASONS,
        "weekday": calendar.WEEKDAYS,
        "all": ["all"],
    }


def _compute_axis_totals(
    flights: DataFrame, airports: Sequence[str], selection: Selection
) -> DataFrame:
    """Aggregate all measures by axis and label in a single pass over the flights."""
    daily = aggregate_departures(
        with_aircraft_labels(departures(flights, airports)).filter(
            selection.condition()
        ),
        "airport",
        "airline",
        "flight_date",
        minutes=F.sum("dep_delay"),
        timed=F.count("dep_delay"),
    )
    derived_axes = {
        "month": calendar.year_month("flight_date"),
        "season": calendar.season("flight_date"),
        "weekday": calendar.weekday_name("flight_date"),
        "all": F.lit("all"),
    }
    measure_cols = ["departures", "cancelled", "minutes", "timed"]
    unpivoted = daily.withColumns(derived_axes).unpivot(
        measure_cols, ["airport", "airline", *derived_axes], "axis", "label"
    )
    for axis, labels in _get_fixed_labels(airports).items():
        spine = build_label_spine(flights.sparkSession, axis=[axis], label=labels)
        unpivoted = unpivoted.unionByName(spine, allowMissingColumns=True)
    totals = (
        unpivoted.groupBy("axis", "label")
        .agg(*sum_columns(*measure_cols))
        .fillna(0, measure_cols)
    )
    return totals.withColumns(
        {
            "cancelled_pct": percent("cancelled", "departures"),
            "mean_delay": F.try_divide("minutes", "timed"),
        }
    )


def _build_chart_table(
    totals: DataFrame, chart: Chart, airports: Sequence[str], min_flights: int
) -> DataFrame:
    """Return a chart's labels and values in display order."""
    df = totals.filter(F.col("axis") == chart.axis)
    fixed_labels = _get_fixed_labels(airports).get(chart.axis)
    if chart.ranked:
        if chart.measure != "departures":
            df = df.filter(F.col("departures") >= min_flights)
        df = df.orderBy(F.desc(chart.measure), "label").limit(DEFAULT_TOP_N)
    else:
        sort_key = (
            F.array_position(F.lit(list(fixed_labels)), F.col("label"))
            if fixed_labels
            else F.col("label")
        )
        df = df.coalesce(1).sortWithinPartitions(sort_key)
    return df.select(F.col("label").alias(chart.axis), chart.measure)


def write_traffic_report(
    spark: SparkSession,
    path: str,
    output: str,
    airports: Sequence[str] = HOME_AIRPORTS,
    min_flights: int = MIN_FLIGHTS,
    selection: Selection = Selection(),
) -> DataFrame:
    """Write one CSV table per chart and the KPI row to ``output``, from Silver or a star schema.

    Only departures matching ``selection`` are counted. Returns all results in one DataFrame with
    ``section``, ``label`` and ``value`` columns.
    """
    flights = report_input.to_flight_schema(
        report_input.read_input(spark, path, selection)
    )
    totals = checkpoint_to_shared_folder(
        _compute_axis_totals(flights, airports, selection)
    )
    charts = {
        chart: _build_chart_table(totals, chart, airports, min_flights)
        for chart in CHARTS
    }
    kpis = totals.filter(F.col("axis") == "all").select(
        *_build_kpi_columns(
            F.col("departures"), F.col("cancelled"), F.col("mean_delay")
        )
    )
    tables = {f"{chart.file}.csv": df for chart, df in charts.items()} | {
        KPI_FILE: kpis
    }
    parallel_map(
        spark,
        lambda file: csv.write_single_csv(tables[file], f"{output}/{file}"),
        tables,
    )
    log.info("wrote %d report tables to %s", len(tables), output)

    sections = {
        chart.section: df.toDF("label", "value") for chart, df in charts.items()
    }
    sections[KPI_SECTION] = kpis.unpivot([], kpis.columns, "label", "value")
    section_dfs = [
        df.select(
            F.lit(section).alias("section"), "label", F.col("value").cast("double")
        )
        for section, df in sections.items()
    ]
    return reduce(DataFrame.unionByName, section_dfs)
