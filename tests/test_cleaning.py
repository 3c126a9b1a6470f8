"""Cleaning of the inputs: what a second delivery, other spellings and unknown customers change."""

import datetime as dt

from pyspark.sql import functions as F

from churnlab import jobs
from churnlab.operators import cleaning as C
from churnlab.operators.integrity import CANONICAL_VALUES
from churnlab.sources.tables import load_tables


def totals(spark, tables, folder):
    C.write_cleaned(tables, folder)
    return sorted(tuple(r) for r in C.activity_totals(C.cleaned_tables(spark, folder, tables)).collect())


def test_second_delivery_and_other_spellings_change_nothing(spark, odd, tmp_path):
    tables = load_tables(spark, odd)
    before = totals(spark, tables, str(tmp_path / "once"))
    again = {name: rows.unionByName(rows.sample(0.5, seed=1)) for name, rows in tables.items()}
    for (name, column), values in CANONICAL_VALUES.items():
        known = F.col(column).isin(values)
        spelled = F.concat(F.lit(" "), F.upper(F.replace(column, F.lit(" "), F.lit("\t "))), F.lit("  "))
        again[name] = again[name].withColumn(column, F.when(known, spelled).otherwise(F.col(column)))
    assert totals(spark, again, str(tmp_path / "again")) == before


def test_cleaned_and_quarantined_rows(spark, odd, tmp_path):
    tables = load_tables(spark, odd)
    C.write_cleaned(tables, str(tmp_path))
    clean, rest = (read(spark, str(tmp_path), tables) for read in (C.cleaned_tables, C.quarantined_rows))
    ids = tables["customers"].select("customer_id").distinct()
    for name, rows in tables.items():
        assert clean[name].schema == rows.schema
        assert clean[name].join(ids, "customer_id", "left_anti").count() == 0
        assert rest[name].join(ids, "customer_id").count() == 0
        if name != "support_tickets":
            assert clean[name].count() + rest[name].count() == C.cleaned(name, rows).count()
    assert sum(rows.count() for rows in rest.values()) > 0
    # Other jobs take the cleaned tables as they are.
    from churnlab.plans.features import churn_features
    assert churn_features(clean).count() > 0


def test_ticket_versions(spark):
    day = dt.date(2024, 1, 1)
    rows = [(1, 7, day, None, 1, 2), (1, 7, day, dt.date(2024, 1, 9), 0, 4), (1, 7, day, dt.date(2024, 1, 5), None, 5),
            (2, 7, day, None, None, None), (1, 8, day, None, 0, 1), (1, 8, day, None, 0, 1)]
    tickets = spark.createDataFrame(rows, "customer_id long, ticket_id long, created_date date, "
                                          "resolved_date date, escalated int, satisfaction_rating int")
    got = sorted(map(tuple, C.merge_ticket_versions(tickets).collect()))
    assert got == [(1, 7, day, dt.date(2024, 1, 9), 1, 4), (1, 8, day, None, 0, 1), (2, 7, day, None, None, None)]


def test_job_keeps_its_output(spark, odd, tmp_path):
    got = jobs.source_tables_cleaning(spark, odd, str(tmp_path / "out"))
    assert got.count() == jobs.read_table(spark, odd, "customers").select("customer_id").distinct().count()
    assert (tmp_path / "out/payments").exists()
