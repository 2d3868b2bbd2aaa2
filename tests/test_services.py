"""Service entitlement and usage against their SQL statement run in DuckDB."""

from __future__ import annotations

import os

import duckdb
import pandas as pd

from conftest import utc
from taxiflow.operators import services as ops
from taxiflow.plans import services
from taxiflow.plans.common import reference_sql


def duck(tables: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("service_calls", "subscriptions"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(tables, name + '.parquet')}')")
    return con.execute(sql).df()


def same(spark_rows: pd.DataFrame, expected: pd.DataFrame, key: list[str]) -> None:
    a = spark_rows.sort_values(key).reset_index(drop=True)
    b = expected[list(spark_rows.columns)].sort_values(key).reset_index(drop=True)
    assert len(a) == len(b)
    for col in a.columns:
        left, right = a[col].astype(object).where(a[col].notna(), None), b[col].astype(object).where(b[col].notna(), None)
        assert [None if x is None else str(x) for x in left] == [None if y is None else str(y) for y in right], col


def test_entitlement_matches_sql(spark, tables):
    got = services.service_entitlement(spark, tables).toPandas()
    expected = duck(tables, reference_sql("service_entitlement"))
    expected["subscription_id"] = expected["subscription_id"].astype("Int64")
    got["subscription_id"] = got["subscription_id"].astype("Int64")
    same(got, expected, ["call_id"])


def test_usage_matches_sql(spark, tables):
    got = services.service_usage(spark, tables).toPandas()
    expected = duck(tables, reference_sql("service_usage"))
    for c in ("calls", "total_rows", "entitled_calls", "batch_id"):
        got[c] = got[c].astype("Int64")
        expected[c] = expected[c].astype("Int64")
    got["service"] = got["service"].fillna("<null>")
    expected["service"] = expected["service"].fillna("<null>")
    same(got, expected, ["tenant_id", "service", "batch_id"])


def test_edge_cases(spark):
    subs = spark.createDataFrame(
        [
            (1, "t1", "fare_report", utc("2031-01-01T00:00:00"), utc("2031-01-10T00:00:00"), 10),
            (2, "t1", "fare_report", utc("2031-01-05T00:00:00"), None, None),
            (3, "t1", "route_advisor", utc("2031-01-01T00:00:00"), None, 5),
        ],
        "subscription_id bigint, tenant_id string, service string, valid_from timestamp, valid_to timestamp, max_batch_rows int",
    )
    calls = spark.createDataFrame(
        [
            (10, "t1", "fare_report", 1, utc("2031-01-02T00:00:00"), 5),  # covered by 1, admitted
            (11, "t1", "fare_report", 1, utc("2031-01-02T00:00:00"), 50),  # covered by 1, over its cap
            (12, "t1", "fare_report", 2, utc("2031-01-10T00:00:00"), 50),  # 1 has ended; 2 has no cap
            (13, "t1", "Fare_Report", 2, utc("2031-01-06T00:00:00"), 1),  # other case: not covered
            (14, "t1", None, 3, utc("2031-01-06T00:00:00"), 1),  # NULL service
            (15, "t1", "route_advisor", 3, utc("2031-01-06T00:00:00"), 6),
            (16, "t9", "fare_report", 3, utc("2031-01-06T00:00:00"), 0),
            (17, "t1", "fare_report", 3, utc("2031-01-06T00:00:00"), 10),  # both admit: least id
        ],
        "call_id bigint, tenant_id string, service string, batch_id bigint, requested_at timestamp, n_rows int",
    )
    got = {r.call_id: (r.entitled, r.subscription_id, r.reason) for r in ops.entitlement(calls, subs).collect()}
    assert got == {
        10: (True, 1, None),
        11: (False, None, "over_cap"),
        12: (True, 2, None),
        13: (False, None, "no_subscription"),
        14: (False, None, "no_subscription"),
        15: (False, None, "over_cap"),
        16: (False, None, "no_subscription"),
        17: (True, 1, None),
    }


def test_gateway_hands_over_only_covered_trips(spark):
    from taxiflow.operators import gateway

    subs = spark.createDataFrame(
        [(1, "t1", "fare_report", utc("2031-01-01T00:00:00"), utc("2031-01-02T00:00:00"), None),
         (2, "t2", "route_advisor", utc("2031-01-01T00:00:00"), None, None)],
        "subscription_id bigint, tenant_id string, service string, valid_from timestamp, valid_to timestamp, max_batch_rows int",
    )
    trips = spark.createDataFrame(
        [("t1", utc("2031-01-01T05:00:00"), utc("2031-01-01T04:50:00"), 10.0, 2.0),
         ("t1", utc("2031-01-01T06:00:00"), utc("2031-01-01T05:50:00"), 5.0, 1.0),
         ("t1", utc("2031-01-02T00:00:00"), utc("2031-01-01T23:50:00"), 7.0, 1.0),  # arrives as the period ends
         ("t2", utc("2031-01-01T05:00:00"), utc("2031-01-01T04:50:00"), 9.0, 1.0)],  # other service only
        "tenant_id string, timestamp timestamp, tpep_dropoff_datetime timestamp, fare_amount double, trip_distance double",
    )
    entitled = gateway.entitled_trips(trips, subs, "fare_report")
    results = gateway.call_service(entitled, gateway.fare_report, gateway.FARE_REPORT_SCHEMA, gateway.FARE_REPORT_COLUMNS)
    got = results.groupBy("tenant_id").agg({"trips": "sum", "fare_total": "sum"}).collect()
    assert [(r["tenant_id"], r["sum(trips)"], r["sum(fare_total)"]) for r in got] == [("t1", 2, 15.0)]
    published = gateway.publish_results(results, "fare_report").collect()
    assert {r.topic for r in published} == {"t1.results.fare_report"}


def test_each_call_takes_the_next_trips_within_its_cap(spark, tables):
    from taxiflow.operators import gateway, services
    from taxiflow.plans.common import enriched, read_table

    calls = services.entitlement(read_table(spark, tables, "service_calls"), read_table(spark, tables, "subscriptions"))
    trips = enriched(spark, tables)
    handed = gateway.hand_over(trips, calls.where("entitled")).persist()
    by_tenant = {}
    for t in sorted(trips.select("tenant_id", "timestamp", "partition", "offset").collect()):
        by_tenant.setdefault(t.tenant_id, []).append(tuple(t)[1:])
    want, taken = {}, {}
    for c in sorted(calls.where("entitled").collect(), key=lambda c: (c.requested_at, c.call_id)):
        start = taken.get((c.tenant_id, c.service), 0)
        taken[c.tenant_id, c.service] = start + c.n_rows
        want[c.call_id] = by_tenant.get(c.tenant_id, [])[start : start + c.n_rows]
    got = {}
    for r in handed.select("call_id", "timestamp", "partition", "offset").collect():
        got.setdefault(r.call_id, []).append(tuple(r)[1:])
    assert {k: sorted(v) for k, v in got.items()} == {k: v for k, v in want.items() if v} and got
    served = gateway.serve(handed)
    topics = {r.topic.rsplit(".", 1)[1] for r in served.select("topic").distinct().collect()}
    assert topics == {r.service for r in handed.select("service").distinct().collect()} & set(gateway.SERVICES)
