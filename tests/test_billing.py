"""Monthly statements: their sums over the sample tables, and months, replays and missing names on small rows."""

from __future__ import annotations

from conftest import envelopes, utc

from taxiflow.operators import billing


def test_months_replays_and_names(spark):
    january, february = envelopes(spark, ["aa", "{"], start="2031-01-31T23:59:59"), envelopes(spark, ["x"], topic="b.taxi")
    sent = january.union(january).union(february)
    checks = spark.createDataFrame([("b", utc("2031-02-01T00:00:00"), None), ("b", utc("2031-02-01T00:00:00"), "bad_value")], "tenant_id string, received_at timestamp, reason string")
    calls = spark.createDataFrame([("b", utc("2031-02-03T00:00:00"), 7, True), ("c", utc("2031-02-03T00:00:00"), 9, False)], "tenant_id string, requested_at timestamp, n_rows int, entitled boolean")
    tenants = spark.createDataFrame([("b", " B "), ("c", "C")], "tenant_id string, display_name string")
    got = billing.statements([billing.message_usage(sent), billing.ingest_usage(checks), billing.service_usage(calls)], tenants)
    assert sorted((r[0], str(r[1]), *r[2:]) for r in got.collect()) == [
        ("b", "2031-01-01", " B ", 1, 1, 0, 0, 0),
        ("b", "2031-02-01", " B ", 0, 0, 1, 1, 7),
        ("tenantA", "2031-01-01", None, 1, 2, 0, 0, 0),
        ("tenantA", "2031-02-01", None, 1, 1, 0, 0, 0),
    ]
