"""How long customers stay, whether contacts that try to keep them go with lower churn, and whom
to contact next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlab.functions import bands
from churnlab.functions.clock import (date_literal, first_date_on_or_after, minus_months,
                                      resolve_as_of)
from churnlab.functions.rates import percent_half_up
from churnlab.functions.ranking import numbered
from churnlab.operators.integrity import CANONICAL_VALUES, normalise_text
from churnlab.operators.windows import complete_rows, customer_base


def cohort_retention_curve(customers: DataFrame, as_of=None) -> DataFrame:
    """Customers of each sign-up month that are still there at the end of each later month.

    Months run from the sign-up month (0) to the last calendar month that ended by ``as_of``.
    Customers without a label, and churned ones without a churn date, are left out. A churn date
    before the sign-up counts in month 0.
    """
    last = minus_months(resolve_as_of(as_of).replace(day=1), 1).date()
    cohort = F.trunc("created_date", "month")
    left = F.when(F.col("churn_flag") == 1, F.greatest(F.lit(0), F.months_between(
        F.trunc("last_update_date", "month"), cohort).cast("int")))
    per_month = (customers
                 .where("churn_flag is not null and (churn_flag != 1 or last_update_date is not null)")
                 .groupBy(cohort.alias("cohort_month"), left.alias("months_since_signup"))
                 .agg(F.count("*").alias("lost")))
    months = F.months_between(date_literal(last), "cohort_month").cast("int")
    curve = (per_month.groupBy("cohort_month").agg(F.sum("lost").alias("customers"))
             .where(F.col("cohort_month") <= date_literal(last))
             .withColumn("months_since_signup", F.explode(F.sequence(F.lit(0), months))))
    so_far = Window.partitionBy("cohort_month").orderBy("months_since_signup")
    return (curve.join(per_month, ["cohort_month", "months_since_signup"], "left")
            .withColumn("retained", F.col("customers")
                        - F.sum(F.coalesce("lost", F.lit(0))).over(so_far))
            .select("cohort_month", "months_since_signup", "customers", "retained",
                    percent_half_up("retained", "customers").alias("retention_percent")))


def retention_uplift_by_segment(customers: DataFrame, contacts: DataFrame, as_of=None) -> DataFrame:
    """Churn of contacted customers against similar ones without a contact, per value segment.

    Similar customers share value segment, lifetime category and contract type (spellings that
    mean no known type are one group). Only labelled customers of the feature table's population count:
    signed up within three years, with both charges and a month of tenure. A contact after the churn date doesn't count. Rates are
    percentages over the contacted customers that have similar ones; repeated contacts change
    nothing.
    """
    first = contacts.groupBy("customer_id").agg(F.min("contact_date").alias("first_contact"))
    churned = F.col("churn_flag") == 1
    contacted = F.col("first_contact").isNotNull() & (
        ~churned | F.col("last_update_date").isNull()
        | (F.col("first_contact") <= F.col("last_update_date")))
    contract = normalise_text(F.col("contract_type"))
    known = [value.lower() for value in CANONICAL_VALUES["customers", "contract_type"]]
    alike = (complete_rows(customer_base(customers, as_of)).where("churn_flag is not null")
             .join(first, "customer_id", "left")
             .groupBy(bands.customer_value_segment("monthly_charges").alias("customer_value_segment"),
                      bands.customer_lifetime_category("tenure_months").alias("lifetime"),
                      F.when(contract.isin(known), contract).alias("contract"))
             .agg(F.count_if(contacted).alias("contacted"),
                  F.count_if(contacted & churned).alias("contacted_churned"),
                  F.count_if(~contacted).alias("others"),
                  F.count_if(~contacted & churned).alias("others_churned")))
    matched = F.when(F.col("others") > 0, F.col("contacted")).otherwise(0)
    rates = (alike.groupBy("customer_value_segment")
             .agg(F.sum("contacted").alias("contacted_customers"),
                  F.sum(matched).alias("matched_customers"),
                  F.sum(F.when(F.col("others") > 0, F.col("contacted_churned"))).alias("churned"),
                  F.sum(F.when(F.col("others") > 0, F.col("contacted") * F.col("others_churned")
                               / F.col("others"))).alias("expected"))
             .where("contacted_customers > 0"))
    size = F.when(F.col("matched_customers") > 0, F.col("matched_customers"))
    own, similar = 100 * F.col("churned") / size, 100 * F.col("expected") / size
    return rates.select("customer_value_segment", "contacted_customers", "matched_customers",
                        F.round(own, 6).alias("contacted_churn_rate"),
                        F.round(similar, 6).alias("similar_churn_rate"),
                        F.round(similar - own, 6).alias("uplift_points"))


def campaign_list(features: DataFrame, scores: DataFrame, contacts: DataFrame, as_of=None,
                  least: float = 0.7) -> DataFrame:
    """Customers to call, ranked within their value segment, with what stands behind the risk.

    ``features`` is the feature table and ``scores`` one model's scores; a customer's latest score
    counts. Listed are customers not known to have left whose churn probability is at least
    ``least``: the likeliest first, then the highest monthly charge, then the smallest id. Ranks are
    numbered over all tasks, so one segment may hold most customers. ``last_contact_date`` is the
    latest retention contact before the clock; repeated contacts change nothing.
    """
    latest = (scores.groupBy("customer_id")
              .agg(F.max_by("churn_probability", "scored_at").alias("churn_probability")))
    before = F.col("contact_date") < date_literal(first_date_on_or_after(resolve_as_of(as_of)))
    called = contacts.where(before).groupBy("customer_id").agg(F.max("contact_date").alias("last_contact_date"))
    risky = (features.where("coalesce(churn, 0) = 0")
             .join(latest.where(F.col("churn_probability") >= least), "customer_id")
             .join(called, "customer_id", "left")
             .select("customer_value_segment", "customer_id", "churn_probability", "monthly_charges",
                     "payment_risk_category", "service_usage_category", "competition_exposure",
                     "engagement_level", "last_contact_date"))
    ranked = numbered(risky, "customer_value_segment",
                      [F.desc("churn_probability"), F.desc("monthly_charges"), F.asc("customer_id")])
    return ranked.select("customer_value_segment", (F.col("place") + 1).alias("campaign_rank"),
                         *risky.columns[1:])
