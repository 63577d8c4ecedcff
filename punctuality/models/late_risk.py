"""Estimate the probability that a flight arrives over 30 minutes late, using only its schedule."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctuality.functions.events import LATE_THRESHOLD_SECONDS, arrival_delay
from punctuality.workspace import materialize

# Feature hashing keeps the model size fixed and handles unseen categories without a vocabulary.
_NUM_HASH_FEATURES = 2**15

# L2 penalty for a prior that each category shifts the log-odds by about 0.3. Its effect shrinks with more flights.
_PRIOR_PRECISION = 10.0


def was_late() -> Column:
    """Return the target label: whether the arrival delay exceeds the late threshold."""
    return arrival_delay() > LATE_THRESHOLD_SECONDS


@dataclass(frozen=True)
class LateRiskModel:
    """Logistic regression on airline, airports, hour and weekday. Falls back to ``base_rate`` if it cannot be fit."""

    base_rate: float
    regression: LogisticRegressionModel | None

    @classmethod
    def fit(cls, arrivals: DataFrame) -> "LateRiskModel":
        """Fit on arrivals with complete timestamps, pre-aggregated by features and label to scan the archive once."""
        training_data = arrivals.withColumns(_build_categorical_features()).groupBy(
            *_build_categorical_features(), was_late().cast("int").alias("label")
        )
        training_data = materialize(training_data.count(), "risk-cases")
        totals = training_data.agg(
            F.zeroifnull(F.sum("count")),
            F.zeroifnull(F.sum(F.col("count") * F.col("label"))),
        )
        num_flights, num_late = totals.first()
        base_rate = (num_late + 1) / (num_flights + 2)
        if num_late in (0, num_flights):
            return cls(base_rate, None)
        estimator = LogisticRegression(
            weightCol="count",
            regParam=_PRIOR_PRECISION / num_flights,
            standardization=False,
            tol=1e-5,
        )
        return cls(base_rate, estimator.fit(_hash_features(training_data)))

    def with_risk(self, flights: DataFrame) -> DataFrame:
        """Add ``risk``, the predicted probability of a late arrival, from 0 to 1."""
        if self.regression is None:
            return flights.withColumn("risk", F.lit(self.base_rate))
        scored = self.regression.transform(
            _hash_features(flights.withColumns(_build_categorical_features()))
        )
        return scored.select(
            *flights.columns,
            F.get(vector_to_array(F.col("probability")), 1).alias("risk")
        )


def _build_categorical_features() -> dict[str, Column]:
    return {
        **{
            column: F.col(column)
            for column in ("airline", "start_airport", "dest_airport")
        },
        "hour": F.hour("scheduled_departure_time"),
        "weekday": F.weekday("scheduled_departure_time"),
    }


def _hash_features(df: DataFrame) -> DataFrame:
    columns = list(_build_categorical_features())
    hasher = FeatureHasher(
        numFeatures=_NUM_HASH_FEATURES,
        inputCols=columns,
        categoricalCols=columns,
        outputCol="features",
    )
    return hasher.transform(df)
