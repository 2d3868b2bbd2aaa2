"""Analytics-service calls: entitlement against subscriptions and usage per batch.

Subscriptions are gathered into one array per tenant and service (a catalog-sized
table), and each call is joined to its array by equality; the time and cap rules are
then higher-order functions over that array. Every call finds at most one array, so
the join needs no aggregation afterwards and the calls are never regrouped to decide
their entitlement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENTITLEMENT_COLUMNS = ["call_id", "tenant_id", "service", "entitled", "subscription_id", "reason"]


def subscription_sets(subscriptions: DataFrame) -> DataFrame:
    """One row per tenant and service with all its subscription periods and caps."""
    period = F.struct("subscription_id", "valid_from", "valid_to", "max_batch_rows")
    return subscriptions.groupBy("tenant_id", "service").agg(F.collect_list(period).alias("_subs"))


def entitlement(calls: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Each call admitted or refused: the least admitting subscription, or the reason.

    Names match exactly; a NULL service matches nothing. A period is half-open and an
    absent end never ends; a NULL cap admits any batch size.
    """
    joined = calls.join(subscription_sets(subscriptions), ["tenant_id", "service"], "left")
    covering = F.filter(
        F.coalesce(F.col("_subs"), F.array()),
        lambda s: (s["valid_from"] <= F.col("requested_at"))
        & (s["valid_to"].isNull() | (F.col("requested_at") < s["valid_to"])),
    )
    staged = joined.select("*", covering.alias("_covering"))
    admitting = F.filter(
        "_covering", lambda s: s["max_batch_rows"].isNull() | (F.col("n_rows") <= s["max_batch_rows"])
    )
    ids = F.transform(admitting, lambda s: s["subscription_id"])
    entitled = F.size(admitting) > 0
    reason = F.when(entitled, F.lit(None)).when(F.size("_covering") > 0, F.lit("over_cap")).otherwise(F.lit("no_subscription"))
    return staged.select(
        "call_id",
        "tenant_id",
        "service",
        "batch_id",
        "requested_at",
        "n_rows",
        entitled.alias("entitled"),
        F.when(entitled, F.array_min(ids)).alias("subscription_id"),
        reason.cast("string").alias("reason"),
    )


def usage(entitled_calls: DataFrame) -> DataFrame:
    """Per tenant, service (NULL its own group) and batch: calls, rows and admitted calls."""
    return entitled_calls.groupBy("tenant_id", "service", "batch_id").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum(F.col("n_rows").cast("bigint")).alias("total_rows"),
        F.sum(F.col("entitled").cast("bigint")).alias("entitled_calls"),
    )
