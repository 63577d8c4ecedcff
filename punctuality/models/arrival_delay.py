"""Predict a flight's arrival delay at take-off.

The departure delay is already known, so the model only learns the change in delay after leaving the gate: a long taxi
adds delay, and a long flight has more slack in its schedule.
"""

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctuality.functions.events import arrival_delay, departure_delay
from punctuality.functions.times import HOUR, MINUTE, diff_seconds
from punctuality.workspace import materialize


@dataclass(frozen=True)
class ArrivalDelayModel:
    """Linear model of the delay added after leaving the gate, in seconds."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, arrivals: DataFrame) -> "ArrivalDelayModel":
        """Fit on arrivals with complete timestamps. With no training data, the model predicts the departure delay.

        Flights with identical features are pre-aggregated, which gives the same least-squares fit from far fewer rows.
        The target is clamped to +/- one hour so that outliers such as diversions and placeholder dates do not skew it.
        """
        features = _build_features()
        added_delay = _clamp(arrival_delay() - departure_delay(), -HOUR, HOUR)
        grouped = arrivals.withColumns(features).groupBy(*features)
        aggregated = materialize(
            grouped.agg(
                F.avg(added_delay).alias("label"), F.count("*").alias("flights")
            ),
            "delay-cases",
        )
        if aggregated.isEmpty():
            return cls(0.0, {})
        training_data = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(aggregated)
        model = LinearRegression(
            weightCol="flights", solver="normal", regParam=1e-3
        ).fit(training_data)
        return cls(
            model.intercept,
            dict(zip(features, model.coefficients.toArray().tolist(), strict=True)),
        )

    def predicted_delay(self) -> Column:
        """Predict the arrival delay in seconds using only the schedule, ``departure_time`` and ``taxi_out``."""
        features = _build_features()
        terms = (features[name] * weight for name, weight in self.weights.items())
        return sum(terms, F.zeroifnull(departure_delay()) + self.intercept)


def _build_features() -> dict[str, Column]:
    scheduled_minutes = F.round(
        diff_seconds("scheduled_arrival_time", "scheduled_departure_time") / MINUTE
    )
    return {
        "taxi_minutes": _clamp(F.zeroifnull("taxi_out"), 0, 4 * 60),
        "taxi_unknown": F.col("taxi_out").isNull().cast("int"),
        "scheduled_minutes": _clamp(F.zeroifnull(scheduled_minutes), 0, 20 * 60),
    }


def _clamp(value: Column, min_value: int, max_value: int) -> Column:
    return F.least(F.greatest(value, F.lit(min_value)), F.lit(max_value))
