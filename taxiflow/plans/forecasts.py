"""Jobs that predict trips from stored ones."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxiflow.operators.trip_times import fit_trip_times, predict_trip_times
from taxiflow.plans.common import enriched, stored
from taxiflow.plans.history import latest_trips
from taxiflow.session import new_run_dir

KNOWN_AT_PICKUP = ["passenger_count", "trip_distance", "ratecodeid", "pulocationid", "dolocationid"]


def trip_time_model(spark: SparkSession, folder: str, learn_until: str = "2031-02-01 00:00:00") -> DataFrame:
    """Learn driving times from trips that ended before ``learn_until``; predict those of trips that began later.

    The stored model is loaded again for the predictions, as a later job would.
    """
    run = new_run_dir(spark, "trip-times")
    cut = F.lit(learn_until).cast("timestamp")
    trips = stored(spark, latest_trips(enriched(spark, folder), [*KNOWN_AT_PICKUP, "driving_time"]), f"{run}/trips")
    fit_trip_times(trips.where(F.col("tpep_dropoff_datetime") < cut)).save(f"{run}/model")
    later = trips.where(F.col("tpep_pickup_datetime") >= cut)
    return predict_trip_times(PipelineModel.load(f"{run}/model"), later).select(
        "tenant_id", "vendorid", "tpep_pickup_datetime", "tpep_dropoff_datetime", "driving_time", "predicted_driving_time"
    )
