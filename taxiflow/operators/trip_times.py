"""Driving times learnt from stored trips and predicted for trips under way.

The logarithm of the driving time is fitted as a linear function of the planned distance and of the
tenant, vendor, rate code, zones, hour and weekday. Squared errors of logarithms make the prediction
a typical time, which a few trips of many hours do not lift. Names and zones are hashed into a fixed
number of columns, so a value never seen before, or missing, simply adds nothing.

Training is one pass that adds up the normal equations over the partitions; their size depends on
``HASHED`` alone.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.pipeline import Pipeline
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HASHED = 1024
#: Distances and times outside these bounds are faults of the meter; distances are cut, times not learnt from.
DISTANCES = (0.1, 200.0)
MOST_SECONDS = 20 * 3600
_NAMES = ["tenant_id", "vendorid", "ratecodeid", "pulocationid", "dolocationid"]


def trip_features(trips: DataFrame) -> DataFrame:
    """Add what is known at pickup, as the model reads it."""
    distance = F.coalesce(F.nanvl("trip_distance", F.lit(0.0)), F.lit(0.0))
    log = F.log(F.least(F.greatest(distance, F.lit(DISTANCES[0])), F.lit(DISTANCES[1])))
    names = {f"_{n}": F.col(n).cast("string") for n in _NAMES}
    times = {"_hour": F.hour("tpep_pickup_datetime").cast("string"), "_weekday": F.weekday("tpep_pickup_datetime").cast("string")}
    return trips.withColumns({"_log": log, "_log2": log * log, **names, **times})


def fit_trip_times(trips: DataFrame, hashed: int = HASHED) -> PipelineModel:
    """Learn from trips with a ``driving_time``; ``model.save(path)`` keeps the result for ``PipelineModel.load``."""
    learnt = trip_features(trips.where(F.col("driving_time").between(1, MOST_SECONDS))).withColumn("_target", F.log("driving_time"))
    categories = [*(f"_{n}" for n in _NAMES), "_hour", "_weekday"]
    stages = [
        FeatureHasher(inputCols=categories, outputCol="_hashed", numFeatures=hashed),
        VectorAssembler(inputCols=["_log", "_log2", "_hashed"], outputCol="_features"),
        LinearRegression(featuresCol="_features", labelCol="_target", predictionCol="_predicted", solver="normal", regParam=1e-4),
    ]
    return Pipeline(stages=stages).fit(learnt)


def predict_trip_times(model: PipelineModel, trips: DataFrame) -> DataFrame:
    """Add ``predicted_driving_time`` in seconds; every trip gets a number."""
    seconds = F.least(F.exp("_predicted"), F.lit(float(MOST_SECONDS)))
    return model.transform(trip_features(trips)).select(*trips.columns, seconds.alias("predicted_driving_time"))
