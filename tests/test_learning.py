"""Model tests on held-out flights from the sample tables and synthetic data with known patterns."""

import datetime
import itertools
import math

import numpy as np
import pytest

from airside.catalog import QUERIES
from airside.learning import aircraft_types, change_points, departure_models, forecast
from airside.learning.queries import HELD_OUT_FROM
from airside.sources.tables import read_flights
from tests.support import (
    collect_multiset,
    parse_date,
    make_flight,
    make_flights_df,
    collect_rows,
    parse_utc,
)

FIRST_DAY = parse_date("2023-01-01")
PAST = parse_date("2024-03-05")
FUTURE = parse_date("2024-07-01")
DEPARTED_AT = parse_utc("2024-03-05T10:10")
FLIGHT_CODE_COUNTER = itertools.count(100)
UNKNOWN_FLIGHT_VALUES = {
    "airline_name": None,
    "airline_iata": None,
    "flight_iata": None,
    "dep_scheduled": None,
}


def area_under_curve(scores, labels):
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def make_flights(count, **overrides):
    """Build ``count`` flight rows that differ only in flight code."""
    return [
        make_flight(flight_iata=f"KT{next(FLIGHT_CODE_COUNTER)}", **overrides)
        for _ in range(count)
    ]


def make_daily_flights(daily_counts, **overrides):
    """Build the given number of flight rows for each day, starting at ``FIRST_DAY``."""
    rows = []
    for offset, count in enumerate(daily_counts):
        rows += make_flights(
            count, flight_date=FIRST_DAY + datetime.timedelta(offset), **overrides
        )
    return rows


def make_flights_from_counts(spark, counts):
    """Explode each (date, airline, count) row into JFK departures with distinct flight codes."""
    counts_df = spark.createDataFrame(
        counts, "flight_date date, airline_name string, count int"
    )
    return counts_df.selectExpr(
        "*",
        "'JFK' AS dep_iata",
        "timestamp(NULL) AS dep_scheduled",
        "posexplode(array_repeat('landed', count)) AS (flight_iata, flight_status)",
    )


class TestOnHeldOutSampleFlights:
    @pytest.fixture
    def run(self, spark, sample):
        return lambda name: QUERIES[name](spark, sample("sf0.1")).toArrow().to_pandas()

    def test_cancellation_risk_meets_auc_and_calibration_thresholds(self, run):
        held_out_pdf = run("cancellation_risk")
        assert area_under_curve(held_out_pdf.risk, held_out_pdf.is_cancelled) >= 0.66
        assert 0.6 < held_out_pdf.risk.mean() / held_out_pdf.is_cancelled.mean() < 1.6

    def test_expected_delay_beats_constant_baseline(self, run):
        held_out_pdf = run("departure_delay_estimate")
        rmse = math.sqrt(
            ((held_out_pdf.dep_delay - held_out_pdf.expected_delay) ** 2).mean()
        )
        assert rmse < 0.92 * held_out_pdf.dep_delay.std()

    def test_type_imputation_is_accurate_and_preserves_reported_types(self, run):
        reported_pdf = run("aircraft_type_imputation").dropna(subset="reported_type")
        assert (
            reported_pdf.predicted_type == reported_pdf.reported_type
        ).mean() >= 0.68
        assert (reported_pdf.filled_type == reported_pdf.reported_type).all()

    def test_busiest_airport_forecast_is_within_nine_percent(self, run):
        forecast_pdf = run("daily_traffic_forecast").query("airport == 'JFK'")
        assert (
            forecast_pdf.forecast - forecast_pdf.departures
        ).abs().sum() < 0.09 * forecast_pdf.departures.sum()


def test_models_return_valid_output_for_all_held_out_flights(spark, data_dir):
    held_out_filter = f"flight_date >= '{HELD_OUT_FROM}'"
    held_out_df = read_flights(spark, data_dir).where(held_out_filter)
    departures_df = QUERIES["analysis_view"](spark, data_dir).where(held_out_filter)

    risks = QUERIES["cancellation_risk"](spark, data_dir).toArrow()
    assert collect_multiset(risks, *risks.column_names[:-1]) == collect_multiset(
        departures_df, *risks.column_names[:-1]
    )
    assert all(0 <= risk <= 1 for risk in risks["risk"].to_pylist())
    delays_df = QUERIES["departure_delay_estimate"](spark, data_dir)
    assert all(
        math.isfinite(delay) for (delay,) in collect_rows(delays_df, "expected_delay")
    )
    types_df = QUERIES["aircraft_type_imputation"](spark, data_dir)
    assert types_df.dropna(subset="predicted_type").count() == held_out_df.count()
    forecasts = collect_rows(
        QUERIES["daily_traffic_forecast"](spark, data_dir), "forecast"
    )
    assert len(forecasts) == 84 and all(0 <= value < math.inf for (value,) in forecasts)
    changes = collect_rows(
        QUERIES["traffic_change_points"](spark, data_dir), "evidence"
    )
    assert all(evidence >= change_points.MIN_EVIDENCE for (evidence,) in changes)


def test_risk_and_delay_models_train_only_on_past_flights(spark):
    train_rows = make_flights(
        300, flight_date=PAST, dep_actual=DEPARTED_AT, dep_delay=5
    )
    train_rows += make_flights(
        200, flight_date=PAST, dep_actual=DEPARTED_AT, dep_delay=65, airline_iata="EM"
    )
    train_rows += make_flights(
        100, flight_date=PAST, flight_status="cancelled", airline_iata=" em"
    )

    def predict(model, **outcome):
        test_cases = [
            {},
            {"airline_iata": "EM", "flight_iata": "EM1"},
            UNKNOWN_FLIGHT_VALUES,
        ]
        rows = train_rows + [
            make_flight(flight_date=FUTURE, dep_actual=DEPARTED_AT, **v, **outcome)
            for v in test_cases
        ]
        result_df = model(make_flights_df(spark, rows), FUTURE)
        return dict(collect_rows(result_df, "flight_iata", result_df.columns[-1]))

    risks = predict(departure_models.cancellation_risk)
    assert risks["KT1"] < 0.06 < risks[None] < 0.25 < risks["EM1"] < 0.35
    assert predict(departure_models.cancellation_risk, flight_status="cancelled") == (
        pytest.approx(risks)
    )
    delays = predict(departure_models.expected_delay, dep_delay=999)
    assert delays == pytest.approx({"KT1": 5, None: 35, "EM1": 65}, abs=4)


def test_duplicate_flights_do_not_bias_cancellation_risk(spark):
    train_rows = make_daily_flights([20] * 200) + make_daily_flights(
        [1] * 200, flight_status="cancelled"
    )
    duplicates = [make_flight(flight_date=FIRST_DAY, flight_status="cancelled")] * 2000
    flights_df = make_flights_df(
        spark,
        [*train_rows, *duplicates, make_flight(flight_date=parse_date("2025-01-01"))],
    )
    [(risk,)] = collect_rows(
        departure_models.cancellation_risk(flights_df, FUTURE), "risk"
    )
    assert 0.04 < risk < 0.12


def test_distinct_flights_in_busy_hour_are_not_downweighted(spark):
    train_rows = make_daily_flights([2] * 31, dep_actual=DEPARTED_AT)
    train_rows += make_flights(
        938, flight_date=FIRST_DAY, dep_actual=DEPARTED_AT, dep_delay=100
    )
    flights_df = make_flights_df(
        spark, [*train_rows, make_flight(flight_date=FUTURE, dep_actual=DEPARTED_AT)]
    )
    [(delay,)] = collect_rows(
        departure_models.expected_delay(flights_df, FUTURE), "expected_delay"
    )
    assert delay == pytest.approx(93.8)


def test_models_handle_empty_or_single_row_training_data(spark):
    for train_rows in (
        [],
        [make_flight(flight_date=PAST, dep_actual=DEPARTED_AT, dep_delay=7)],
    ):
        flights_df = make_flights_df(
            spark,
            [*train_rows, make_flight(flight_date=FUTURE, dep_actual=DEPARTED_AT)],
        )
        [(risk,)] = collect_rows(
            departure_models.cancellation_risk(flights_df, FUTURE), "risk"
        )
        delays = collect_rows(
            departure_models.expected_delay(flights_df, FUTURE), "expected_delay"
        )
        assert 0 < risk <= 0.5 and delays == [(7.0 if train_rows else 0.0,)]
        assert collect_rows(
            aircraft_types.impute_types(flights_df, FUTURE), "filled_type"
        ) == [(None,)]


def test_type_imputation_falls_back_from_flight_code_to_airline_to_global_mode(spark):
    train_rows = [make_flight(flight_date=PAST, aircraft_iata="own")]
    train_rows += [
        make_flight(flight_date=PAST, flight_iata="KT2", aircraft_iata="fleet")
    ] * 2
    train_rows += [
        make_flight(flight_date=PAST, aircraft_iata="common", **UNKNOWN_FLIGHT_VALUES)
    ] * 3
    test_cases = [
        {"flight_iata": " kt1", "aircraft_iata": "new"},
        {"flight_iata": "KT3"},
        UNKNOWN_FLIGHT_VALUES,
    ]
    flights_df = make_flights_df(
        spark, train_rows + [make_flight(flight_date=FUTURE, **v) for v in test_cases]
    )
    imputed_df = aircraft_types.impute_types(flights_df, FUTURE)
    assert set(
        collect_rows(imputed_df, "flight_iata", "predicted_type", "filled_type")
    ) == {
        (" kt1", "own", "new"),
        ("KT3", "fleet", "fleet"),
        (None, "common", "common"),
    }


def test_forecast_fits_trend_and_weekly_seasonality_ignoring_bad_and_future_data(spark):
    offsets = np.arange(420)
    true_counts = np.round(
        60 * np.exp(0.3 * offsets / 365) * np.where(offsets % 7 == 6, 0.7, 1)
    )
    observed_counts = np.where(
        (offsets >= 392) | (abs(offsets - 380) < 5), 0, true_counts
    ).astype(int)
    date_outliers = [
        make_flight(flight_date=date)
        for date in (parse_date("0001-01-01"), parse_date("2019-05-05"), None)
    ]
    duplicates = [make_flight(flight_date=parse_date("2024-01-03"))] * 12_000
    flights_df = make_flights_df(
        spark, make_daily_flights(observed_counts) + date_outliers + duplicates
    )
    result_df = forecast.forecast_daily_departures(
        flights_df, FIRST_DAY + datetime.timedelta(392)
    )
    forecast_pdf = result_df.toArrow().to_pandas().sort_values("flight_date")
    assert list(forecast_pdf.query("airport == 'JFK'").forecast) == pytest.approx(
        true_counts[392:], rel=0.04
    )
    assert (
        not forecast_pdf.query("airport != 'JFK'").forecast.any()
        and not forecast_pdf.departures.any()
    )


def test_forecast_handles_history_older_than_ten_years(spark):
    counts = [
        (parse_date("2013-01-01") + datetime.timedelta(n), "Kite Air", 11)
        for n in range(730)
    ]
    result_df = forecast.forecast_daily_departures(
        make_flights_from_counts(spark, counts), parse_date("2025-12-04")
    )
    forecasts = [
        value
        for (value,) in collect_rows(result_df.where("airport = 'JFK'"), "forecast")
    ]
    assert forecasts == pytest.approx([11] * 28, rel=0.02)


def test_large_airport_forecast_is_within_seven_percent(spark):
    offsets = np.arange(731)
    rng = np.random.default_rng(1)
    traffic_factor = np.exp(0.08 * offsets / 365) * np.where(offsets % 7 == 6, 0.8, 1)
    traffic_factor *= (1 + 0.1 * np.sin(offsets * 2 * np.pi / 365)) * rng.normal(
        1, 0.03, 731
    )
    samples = enumerate(rng.poisson(1100 * traffic_factor).tolist())
    counts = [
        (FIRST_DAY + datetime.timedelta(offset), "Kite Air", n) for offset, n in samples
    ]
    result_df = forecast.forecast_daily_departures(
        make_flights_from_counts(spark, counts), parse_date("2024-12-04")
    )
    forecast_pdf = result_df.where("airport = 'JFK'").toArrow().to_pandas()
    assert forecast_pdf.departures.mean() >= 1000
    assert (
        forecast_pdf.forecast - forecast_pdf.departures
    ).abs().sum() <= 0.07 * forecast_pdf.departures.sum()


def test_step_change_in_single_year_is_detected_but_unconfirmed(spark):
    end_dates = {
        "steady": parse_date("2024-01-01"),
        "first": parse_date("2023-07-01"),
        "ides": parse_date("2023-07-15"),
    }
    dates = [FIRST_DAY + datetime.timedelta(offset) for offset in range(365)]
    counts = [
        (date, airline, 10)
        for airline, end in end_dates.items()
        for date in dates
        if date < end
    ]
    changes_df = change_points.detect_change_points(
        make_flights_from_counts(spark, counts)
    )
    assert sorted(
        collect_rows(changes_df, "airline", "change", "change_date", "is_confirmed")
    ) == [
        ("first", "left", end_dates["first"], False),
        ("ides", "left", end_dates["ides"], False),
    ]


@pytest.mark.parametrize("scale", [1, 8, 100])
def test_detects_only_persistent_changes_despite_seasonality_trend_gaps_and_duplicates(
    spark, scale
):
    offsets = np.arange(731)
    dates = [FIRST_DAY + datetime.timedelta(offset) for offset in range(731)]
    months = np.array([date.month for date in dates])
    traffic_factor = (1 + 0.25 * np.sin(offsets * 2 * np.pi / 365)) * np.exp(
        0.08 * offsets / 365
    )
    traffic_factor[(offsets % 97 == 0) | (abs(offsets - 225) < 10)] = 0
    base_rates = {
        "steady": np.full(731, 12.0),
        "summer only": np.where(np.isin(months, (6, 7, 8)), 5.0, 0),
        "paused": np.where(abs(offsets - 300) < 35, 0, 4.0),
        "entered": np.where(offsets < 410, 0, 3.0),
        "left": np.where(offsets < 150, 3.0, 0),
        "grew": np.where(offsets < 500, 3.0, 7.0),
        "shrank": np.where(offsets < 290, 8.0, 3.0),
    }
    rng = np.random.default_rng(scale)
    counts = [(None, "steady", 1), (parse_date("1900-01-01"), "steady", 1)]
    for airline, base_rate in base_rates.items():
        samples = rng.poisson(scale * base_rate * traffic_factor).tolist()
        counts += [(date, airline, count) for date, count in zip(dates, samples)]
    duplicates_df = make_flights_from_counts(spark, [(dates[367], "grew", 1)] * 8000)
    changes = change_points.detect_change_points(
        make_flights_from_counts(spark, counts).union(duplicates_df)
    )
    assert changes.where("NOT is_confirmed").isEmpty()
    changes = sorted(collect_rows(changes, "airline", "change", "change_date"))
    expected_offsets = {"entered": 410, "grew": 500, "left": 150, "shrank": 290}
    assert [row[:2] for row in changes] == [
        (airline, airline) for airline in expected_offsets
    ]
    assert all(
        abs((date - FIRST_DAY).days - expected_offsets[airline]) <= 7
        for airline, _, date in changes
    )


def test_steady_airlines_produce_no_false_positive_change_points(spark):
    rng = np.random.default_rng(0)
    rows = []
    for i in range(150):
        rows += make_daily_flights(rng.poisson(0.8, 731), airline_name=f"Steady {i}")
    assert change_points.detect_change_points(make_flights_df(spark, rows)).isEmpty()
