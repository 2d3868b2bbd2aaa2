"""Monthly usage per tenant: messages, ingested rows and analytics-service rows, as the basis for charging."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxiflow.sources.messages import tenant_of_topic

COUNTS = ["messages", "message_bytes", "ingest_rows", "admitted_calls", "service_rows"]


def _month(time: str) -> Column:
    return F.trunc(F.to_date(time), "month").alias("month_start")


def message_usage(messages: DataFrame) -> DataFrame:
    """Envelopes and their payload bytes; a replay under the same offset counts once, a resend again."""
    sent = messages.select(
        tenant_of_topic(F.col("topic")).alias("tenant_id"), _month("timestamp"),
        "topic", "partition", "offset", F.octet_length("value").alias("n_bytes"),
    )
    once = sent.dropDuplicates(["topic", "partition", "offset"])
    return once.groupBy("tenant_id", "month_start").agg(F.count("*").alias("messages"), F.sum("n_bytes").alias("message_bytes"))


def ingest_usage(checks: DataFrame) -> DataFrame:
    """Accepted rows of batch requests; a retry under a new request id counts again."""
    accepted = checks.where(F.col("reason").isNull()).select("tenant_id", _month("received_at"))
    return accepted.groupBy("tenant_id", "month_start").agg(F.count("*").alias("ingest_rows"))


def service_usage(entitled_calls: DataFrame) -> DataFrame:
    """Admitted calls of the analytics services and the rows handed over with them."""
    admitted = entitled_calls.where("entitled").select("tenant_id", _month("requested_at"), "n_rows")
    return admitted.groupBy("tenant_id", "month_start").agg(F.count("*").alias("admitted_calls"), F.sum("n_rows").alias("service_rows"))


def statements(usages: list[DataFrame], tenants: DataFrame) -> DataFrame:
    """One row per tenant and month with any use; a kind of use that did not occur is 0.

    Tenants without a registration are listed too, with a NULL name.
    """
    used = usages[0]
    for usage in usages[1:]:
        used = used.unionByName(usage, allowMissingColumns=True)
    totals = used.groupBy("tenant_id", "month_start").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS])
    return totals.join(tenants.select("tenant_id", "display_name"), "tenant_id", "left").select(
        "tenant_id", "month_start", "display_name", *COUNTS
    )
