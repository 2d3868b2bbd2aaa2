"""Jobs that tenants are charged by."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxiflow.operators import billing, descriptors, ingest, services
from taxiflow.plans.common import messages, read_table, stored_run


def monthly_usage_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Each tenant's stored statement per month: messages, ingested rows and analytics-service rows."""
    registry = descriptors.created_tables(read_table(spark, folder, "table_descriptors"))
    checks = ingest.row_checks(ingest.parsed_requests(read_table(spark, folder, "ingest_requests"), registry))
    calls = services.entitlement(read_table(spark, folder, "service_calls"), read_table(spark, folder, "subscriptions"))
    usages = [billing.message_usage(messages(spark, folder)), billing.ingest_usage(checks), billing.service_usage(calls)]
    return stored_run(spark, billing.statements(usages, read_table(spark, folder, "tenants")), "statements")
