"""Predict cancellation risk and departure delay from schedule data.

Both are regularized linear models over hashed categorical features. Flights with identical features
are first aggregated into weighted rows, so the optimizer iterates over a table whose size doesn't
depend on the number of flights.
"""

import datetime
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airside.analytics.departures import departures
from airside.functions import calendar, text
from airside.functions.measures import zero_if_null, row_count, total
from airside.model import FLIGHT_KEY, HOME_AIRPORTS
from airside.sources.storage import checkpoint_to_shared_folder

CATEGORICAL_COLUMNS = ("airport", "carrier", "hour", "month")
NUM_HASH_FEATURES = 1 << 14
MAX_ITERATIONS = 30

# Standard deviations of the normal priors that shrink each category's coefficient toward zero.
RISK_PRIOR_LOG_ODDS = 0.5
DELAY_PRIOR_DEVIATIONS = 0.25


def _with_categories(flights: DataFrame) -> DataFrame:
    """Add categorical features known before departure. Null or unseen categories have no effect."""
    carrier = F.coalesce(
        text.null_if_empty(text.normalize_code("airline_iata")), "airline"
    )
    hour = calendar.utc_hour("dep_scheduled")
    month = F.month("flight_date")
    return flights.withColumns({"carrier": carrier, "hour": hour, "month": month})


def _with_features(df: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        numFeatures=NUM_HASH_FEATURES,
        inputCols=list(CATEGORICAL_COLUMNS),
        categoricalCols=list(CATEGORICAL_COLUMNS),
        outputCol="features",
    )
    return hasher.transform(df)


def _split(flights: DataFrame, cutoff: datetime.date) -> tuple[DataFrame, DataFrame]:
    categorized = _with_categories(flights)
    is_train = F.col("flight_date") < cutoff
    return categorized.filter(is_train), categorized.filter(~is_train)


def _aggregate_weighted_cells(
    train: DataFrame, label: Column
) -> tuple[DataFrame, int, float]:
    """Return the weight and mean label per category combination, plus the overall weight and mean.

    Flights are weighted equally and deduplicated by key, so repeated loads count once.
    """
    flights = train.groupBy(*CATEGORICAL_COLUMNS, *FLIGHT_KEY).agg(
        F.avg(label).alias("label")
    )
    cells = flights.groupBy(*CATEGORICAL_COLUMNS).agg(
        row_count("weight"), F.avg("label").alias("label")
    )
    cells = checkpoint_to_shared_folder(cells)
    weighted_mean = F.try_divide(
        F.sum(F.col("label") * F.col("weight")), F.sum("weight")
    )
    return (
        _with_features(cells),
        *cells.agg(total("weight"), zero_if_null(weighted_mean)).first(),
    )


def _expand_binary_outcomes(cells: DataFrame) -> DataFrame:
    """Split each cell's weight between classes 0 and 1, using its label as the positive rate."""
    outcomes = cells.withColumn("outcome", F.explode(F.lit([0.0, 1.0])))
    class_fraction = 1 - F.abs(F.col("outcome") - F.col("label"))
    return outcomes.withColumns(
        {"label": F.col("outcome"), "weight": F.col("weight") * class_fraction}
    )


def cancellation_risk(
    flights: DataFrame, cutoff: datetime.date, airports: Sequence[str] = HOME_AIRPORTS
) -> DataFrame:
    """Train on departures before ``cutoff`` and predict cancellation ``risk`` for the rest."""
    train, holdout = _split(departures(flights, airports), cutoff)
    cells, num_flights, cancellation_rate = _aggregate_weighted_cells(
        train, F.col("is_cancelled").cast("int")
    )
    if 0 < cancellation_rate < 1:
        model = LogisticRegression(
            weightCol="weight",
            regParam=1 / (num_flights * RISK_PRIOR_LOG_ODDS**2),
            standardization=False,
            maxIter=MAX_ITERATIONS,
        ).fit(_expand_binary_outcomes(cells))
        holdout = model.transform(_with_features(holdout))
        risk = vector_to_array(F.col("probability"))[1]
    else:
        # A classifier needs both classes in the training data; fall back to the smoothed base rate.
        risk = F.lit((cancellation_rate * num_flights + 0.5) / (num_flights + 1))
    return holdout.select(*FLIGHT_KEY, "airport", "is_cancelled", risk.alias("risk"))


def expected_delay(
    flights: DataFrame, cutoff: datetime.date, airports: Sequence[str] = HOME_AIRPORTS
) -> DataFrame:
    """Train on departed flights before ``cutoff`` and predict the delay for the rest."""
    departed = departures(flights, airports).dropna(subset=["dep_actual", "dep_delay"])
    train, holdout = _split(departed, cutoff)
    cells, num_flights, mean_delay = _aggregate_weighted_cells(
        train, F.col("dep_delay")
    )
    label_stddev = (
        (cells.agg(F.stddev_pop("label")).first()[0] or 0.0) if num_flights else 0.0
    )
    if label_stddev > 0:
        # Compensate for the estimator dividing the penalty by the label standard deviation.
        model = LinearRegression(
            weightCol="weight",
            regParam=label_stddev / (num_flights * DELAY_PRIOR_DEVIATIONS**2),
            standardization=False,
            solver="l-bfgs",
            maxIter=MAX_ITERATIONS,
        ).fit(cells)
        holdout = model.transform(_with_features(holdout))
        prediction = F.col("prediction")
    else:
        prediction = F.lit(float(mean_delay))
    return holdout.select(
        *FLIGHT_KEY, "airport", "dep_delay", prediction.alias("expected_delay")
    )
