"""Retention curves and contact uplift on small rows with results worked out by hand."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from churnlab import jobs
from churnlab.operators.retention import (campaign_list, cohort_retention_curve,
                                         retention_uplift_by_segment)


def test_retention_curve(spark):
    day = dt.date
    rows = [(day(2024, 9, 3), 0, None), (day(2024, 9, 30), 1, day(2024, 11, 30)),
            (day(2024, 9, 9), 1, day(2024, 1, 1)), (day(2024, 9, 9), 1, None),
            (day(2024, 9, 9), None, day(2024, 10, 1)), (day(2024, 12, 31), 1, day(2025, 1, 5)),
            (day(2025, 1, 1), 0, None)]
    df = spark.createDataFrame(rows, "created_date date, churn_flag int, last_update_date date")
    got = sorted(tuple(r) for r in cohort_retention_curve(df).collect())
    sept = day(2024, 9, 1)
    assert got == [(sept, 0, 3, 2, Decimal("66.67")), (sept, 1, 3, 2, Decimal("66.67")),
                   (sept, 2, 3, 1, Decimal("33.33")), (sept, 3, 3, 1, Decimal("33.33")),
                   (day(2024, 12, 1), 0, 1, 1, Decimal("100.00"))]
    assert cohort_retention_curve(df.limit(0)).count() == 0


def test_contact_uplift(spark, odd):
    customers = jobs.read_table(spark, odd, "customers").limit(0)
    base = dict.fromkeys(customers.columns) | {
        "created_date": dt.date(2024, 1, 1), "tenure_months": 5, "monthly_charges": Decimal(20),
        "total_charges": Decimal(100), "last_update_date": dt.date(2024, 6, 1)}
    rows = [(1, "One year", 1), (2, " one  YEAR", 0), (3, "One year", 1), (4, "One year", 0),
            (5, "One year", 0), (6, "Two year", 0), (7, "One year", None)]
    customers = spark.createDataFrame(
        [tuple((base | {"customer_id": i, "contract_type": c, "churn_flag": f}).values())
         for i, c, f in rows], customers.schema)
    # Customer 3 was only called after leaving; customer 6 has nobody like them.
    calls = [(1, dt.date(2024, 6, 1)), (1, dt.date(2024, 6, 1)), (2, dt.date(2024, 7, 1)),
             (3, dt.date(2024, 6, 2)), (6, dt.date(2024, 2, 1)), (7, dt.date(2024, 2, 1))]
    # Customers who signed up long ago, or have no total charges, change nothing.
    old = customers.withColumns({"customer_id": F.col("customer_id") + 10, "created_date": F.lit(dt.date(2015, 1, 1))})
    new = customers.withColumns({"customer_id": F.col("customer_id") + 20,
                                 "total_charges": F.lit(None).cast("decimal(12,2)")})
    customers = customers.unionByName(old).unionByName(new)
    calls += [(i + more, day) for i, day in calls for more in (10, 20)]
    contacts = spark.createDataFrame(calls, "customer_id long, contact_date date")
    got = sorted(tuple(r) for r in retention_uplift_by_segment(customers, contacts).collect())
    assert got == [("Low Value", 3, 2, 50.0, 33.333333, -16.666667)]


def test_campaign_ranks(spark):
    """Made-up customers with many ties, nine tenths of them in one segment."""
    draw = random.Random(5)
    rows = [(i, "Low Value" if i % 10 else draw.choice(["High Value", "Medium Value"]), draw.choice([0, 0, 1, None]),
             Decimal(draw.randrange(20, 25)), draw.choice([None, 0.2, 0.7, 0.8, 0.9])) for i in range(2000)]
    features = spark.createDataFrame([(*r[:4], "a", "b", "c", "d") for r in rows], """
        customer_id long, customer_value_segment string, churn int, monthly_charges decimal(10,2),
        payment_risk_category string, service_usage_category string, competition_exposure string,
        engagement_level string""")
    scores = spark.createDataFrame([(r[0], dt.datetime(2024, 1, 1), r[4]) for r in rows]
                                   + [(r[0], dt.datetime(2023, 1, 1), 0.95) for r in rows if r[4]],
                                   "customer_id long, scored_at timestamp_ntz, churn_probability double")
    contacts = spark.createDataFrame([(k, day) for k in range(0, 2000, 3) for day in (
        dt.date(2024, 3, 1), dt.date(2024, 12, 31), dt.date(2024, 12, 31), dt.date(2025, 1, 1))],
        "customer_id long, contact_date date")
    got = {(r.customer_value_segment, r.campaign_rank): (r.customer_id, r.last_contact_date)
           for r in campaign_list(features, scores, contacts).collect()}
    want = {}
    for segment in {r[1] for r in rows}:
        listed = sorted((-r[4], -r[3], r[0]) for r in rows if r[1] == segment and not r[2] and (r[4] or 0) >= 0.7)
        for rank, (*_, customer) in enumerate(listed, 1):
            want[segment, rank] = customer, None if customer % 3 else dt.date(2024, 12, 31)
    assert got == want
