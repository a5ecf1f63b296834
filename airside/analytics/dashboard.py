"""Dashboard tables computed from the persisted star schema."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airside.analytics.departures import (
    cancellation_rate,
    first_of_month,
    sum_columns,
    aggregate_departures,
    count_departures,
)
from airside.analytics.selection import Selection, with_aircraft_labels
from airside.functions import calendar, text
from airside.functions.measures import percent
from airside.model import (
    DIM_AIRCRAFT,
    DIM_AIRLINE,
    DIM_AIRPORT,
    DIM_DATE,
    DEPARTURE_FK,
    FACT_FLIGHTS,
    HOME_AIRPORTS,
)
from airside.operators.lookup import lookup_join
from airside.sources.star import Star


def get_star_departures(
    star: Star, airports: Sequence[str] = HOME_AIRPORTS
) -> DataFrame:
    """Return fact rows for departures from ``airports`` with a known date.

    Adds ``flight_date``, ``airport`` and ``is_cancelled``. Labels are normalized in the dimensions,
    once per member rather than once per flight.
    """
    airport_dim = star[DIM_AIRPORT].select(
        F.col(DIM_AIRPORT.id).alias(DEPARTURE_FK.column),
        text.normalize_code("iata").alias("airport"),
    )
    airport_dim = airport_dim.filter(F.col("airport").isin(*airports))
    date_dim = (
        star[DIM_DATE]
        .select(DIM_DATE.id, F.col("full_date").alias("flight_date"))
        .dropna()
    )
    facts = lookup_join(star[FACT_FLIGHTS], airport_dim, [DEPARTURE_FK.column], "inner")
    facts = lookup_join(facts, date_dim, [DIM_DATE.id], "inner")
    return facts.withColumn("is_cancelled", text.is_cancelled("flight_status"))


def _with_airline(facts: DataFrame, star: Star) -> DataFrame:
    airline_dim = star[DIM_AIRLINE].select(
        DIM_AIRLINE.id, text.strip("airline_name").alias("airline")
    )
    return lookup_join(facts, airline_dim, [DIM_AIRLINE.id]).fillna(
        text.UNKNOWN, "airline"
    )


def _with_aircraft(facts: DataFrame, star: Star) -> DataFrame:
    aircraft_dim = star[DIM_AIRCRAFT].select(DIM_AIRCRAFT.id, *DIM_AIRCRAFT.key)
    aircraft_dim = aircraft_dim.toDF(
        DIM_AIRCRAFT.id, "aircraft_registration", "aircraft_iata"
    )
    return with_aircraft_labels(lookup_join(facts, aircraft_dim, [DIM_AIRCRAFT.id]))


def _get_labelled_departures(
    star: Star, selections: Collection[Selection], airports: Sequence[str]
) -> DataFrame:
    """Return departures with the labels the selections filter on, pruned to the selected months."""
    pruned_star = star.pruned(
        lambda month: any(selection.takes_month(month) for selection in selections)
    )
    facts = _with_airline(get_star_departures(pruned_star, airports), star)
    return (
        _with_aircraft(facts, star)
        if any(s.needs_aircraft for s in selections)
        else facts
    )


def _get_filtered_departures(
    star: Star, selection: Selection, airports: Sequence[str]
) -> DataFrame:
    return _get_labelled_departures(star, [selection], airports).filter(
        selection.condition()
    )


def compute_filtered_kpis(
    star: Star,
    selections: Mapping[str, Selection],
    airports: Sequence[str] = HOME_AIRPORTS,
) -> DataFrame:
    """Compute flight count, cancellation count and cancellation rate for each named selection.

    All selections are evaluated in a single pass that reads only the months they cover.
    """
    facts = _get_labelled_departures(star, selections.values(), airports)
    kpi_structs = [
        F.struct(
            F.lit(name).alias("selection"),
            F.count_if(is_selected).alias("total_flights"),
            F.count_if(is_selected & F.col("is_cancelled")).alias(
                "total_cancellations"
            ),
        )
        for name, is_selected in (
            (name, s.condition()) for name, s in selections.items()
        )
    ]
    return (
        facts.agg(F.array(*kpi_structs).alias("answers"))
        .select(F.inline("answers"))
        .withColumn(
            "cancellation_rate_pct", percent("total_cancellations", "total_flights")
        )
    )


def build_filtered_charts(
    star: Star,
    selections: Mapping[str, Selection],
    airports: Sequence[str] = HOME_AIRPORTS,
) -> DataFrame:
    """Build all chart data for each named selection in a single pass, so totals are consistent.

    Each chart is grouped by a ``label`` (airport or airline), a ``period``, or both.
    """
    selection_names = F.array(
        *[F.when(selection.condition(), name) for name, selection in selections.items()]
    )
    daily_totals = aggregate_departures(
        _get_labelled_departures(star, selections.values(), airports),
        F.array_compact(selection_names).alias("selections"),
        "airport",
        "airline",
        "flight_date",
        minutes=F.sum("departure_delay_min"),
        timed=F.count("departure_delay_min"),
    )
    airline = F.col("airline")
    month = calendar.year_month("flight_date")
    null_string = F.lit(None).cast("string")
    charts = {
        "airport": (F.col("airport"), null_string),
        "airline": (airline, null_string),
        "month": (null_string, month),
        "season": (null_string, calendar.season("flight_date")),
        "weekday": (null_string, calendar.weekday_name("flight_date")),
        "airline_month": (airline, month),
        "airline_quarter": (airline, calendar.year_quarter("flight_date")),
    }
    chart_structs = [
        F.struct(
            F.lit(chart).alias("chart"), label.alias("label"), period.alias("period")
        )
        for chart, (label, period) in charts.items()
    ]
    group_keys = ["selection", "chart", "label", "period"]
    return (
        daily_totals.withColumn("selection", F.explode("selections"))
        .select("*", F.inline(F.array(*chart_structs)))
        .groupBy(*group_keys)
        .agg(*sum_columns("departures", "cancelled", "minutes", "timed"))
        .select(
            *group_keys,
            F.col("departures").alias("flights"),
            F.col("cancelled").alias("cancelled_flights"),
            cancellation_rate(),
            F.try_divide("minutes", "timed").alias("avg_delay_min"),
        )
    )


def build_basic_charts(
    star: Star,
    airports: Sequence[str] = HOME_AIRPORTS,
    selection: Selection = Selection(),
) -> DataFrame:
    """Count flights by airline, by airport and by month, unpivoted to ``chart`` and ``label``."""
    facts = _get_filtered_departures(star, selection, airports)
    return (
        count_departures(facts, "airline", "airport", first_of_month())
        .withColumn("month", calendar.year_month("month"))
        .unpivot("departures", ["airline", "airport", "month"], "chart", "label")
        .groupBy("chart", "label")
        .agg(F.sum("departures").alias("flights"))
    )


def count_by_airline_month_quarter(
    star: Star,
    airports: Sequence[str] = HOME_AIRPORTS,
    selection: Selection = Selection(),
) -> DataFrame:
    """Count each airline's flights by month, alongside its total for that quarter."""
    facts = _get_filtered_departures(star, selection, airports)
    monthly = count_departures(facts, "airline", first_of_month()).select(
        "airline",
        F.year("month").alias("year"),
        F.quarter("month").alias("quarter"),
        F.month("month").alias("month"),
        F.col("departures").alias("month_flights"),
    )
    quarter_window = Window.partitionBy("airline", "year", "quarter")
    return monthly.withColumn(
        "quarter_flights", F.sum("month_flights").over(quarter_window)
    )


def compute_monthly_kpis(
    star: Star,
    airports: Sequence[str] = HOME_AIRPORTS,
    selection: Selection = Selection(),
) -> DataFrame:
    """Compute departures, cancellations and mean delay per airport and month."""
    facts = _get_filtered_departures(star, selection, airports)
    return aggregate_departures(
        facts, "airport", first_of_month(), delay=F.avg("departure_delay_min")
    ).select(
        "airport",
        calendar.year_month("month").alias("year_month"),
        F.col("departures").alias("total_departures"),
        F.col("cancelled").alias("cancelled_flights"),
        F.col("delay").alias("average_departure_delay"),
    )
