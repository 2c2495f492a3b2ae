"""How long trips take, learned from past ones."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.functions.spatial import great_circle_metres
from wayfold.operators.tracks import trips

_RESULT = ["dataset", "trajectory_id", "vehicle_id", "start_ts", "actual_seconds", "predicted_seconds"]
_FEATURES = ["metres", "from_latitude", "from_longitude", "to_latitude", "to_longitude", "hour", "weekday"]


def _timed_trips(tracks: DataFrame) -> DataFrame:
    """Trips that take time, with what is known at departure: both ends, their distance, hour and weekday."""
    ends = (F.col(c) for c in ("from_latitude", "from_longitude", "to_latitude", "to_longitude"))
    return (
        trips(tracks)
        .where("end_ts > start_ts")
        .withColumns(
            {
                "actual_seconds": F.col("end_ts") - F.col("start_ts"),
                "metres": great_circle_metres(*ends),
                "hour": F.pmod("start_ts", F.lit(86_400)) / 3600,
                "weekday": F.pmod(F.floor(F.col("start_ts") / 86_400), F.lit(7)).cast("double"),
            }
        )
        .drop("end_ts", "n_samples")
    )


def predict_travel_times(tracks: DataFrame, learn_before: int) -> DataFrame:
    """Predict the duration of every trip that starts at or after ``learn_before`` from the earlier ones.

    A trip is a track whose last sample is later than its first.  Boosted trees learn the logarithm of
    the duration, so a prediction is positive and lies near the median of similar trips.  They see where
    and when a trip starts and where it ends, never its duration or the samples between.  Without
    earlier trips ``predicted_seconds`` is null.
    """
    timed = _timed_trips(tracks)
    learned, later = timed.where(F.col("start_ts") < learn_before), timed.where(F.col("start_ts") >= learn_before)
    if learned.isEmpty():
        return later.withColumn("predicted_seconds", F.lit(None).cast("double")).select(*_RESULT)
    features = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    trees = GBTRegressor(labelCol="log_seconds", predictionCol="log_predicted", maxIter=20, maxDepth=4, stepSize=0.2, seed=0)
    model = trees.fit(features.transform(learned.withColumn("log_seconds", F.log("actual_seconds"))))
    predicted = model.transform(features.transform(later))
    return predicted.withColumn("predicted_seconds", F.exp("log_predicted")).select(*_RESULT)
