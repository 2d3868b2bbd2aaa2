"""Jobs over analytics-service calls and the tenants' subscriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxiflow.operators import gateway, services
from taxiflow.plans.common import enriched, read_table, stored
from taxiflow.session import new_run_dir


def _entitled(spark: SparkSession, folder: str) -> DataFrame:
    return services.entitlement(read_table(spark, folder, "service_calls"), read_table(spark, folder, "subscriptions"))


def service_entitlement(spark: SparkSession, folder: str) -> DataFrame:
    """Every call admitted or refused against the tenant's subscriptions."""
    return _entitled(spark, folder).select(*services.ENTITLEMENT_COLUMNS)


def service_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Batch sizes per tenant, service and batch, with the calls admitted."""
    return services.usage(_entitled(spark, folder))


def service_gateway(spark: SparkSession, folder: str) -> DataFrame:
    """Trips handed to the analytics services by admitted call; their results published per tenant."""
    run = new_run_dir(spark, "gateway")
    admitted = _entitled(spark, folder).where("entitled")
    handed = stored(spark, gateway.hand_over(enriched(spark, folder), admitted), f"{run}/handed", ("service",))
    return stored(spark, gateway.serve(handed), f"{run}/results", ("topic",))
