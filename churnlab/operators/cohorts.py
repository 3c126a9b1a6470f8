"""Search all combinations of customer attributes for cohorts that churn.

A cohort can only be large enough if each of its values is, so rare values go first, and with them
most combinations. Customers with equal attributes are counted together before combinations are
formed, and a combination travels as one number: names are put back for the cohorts that are found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.functions import bands
from churnlab.functions.rates import percent_half_up
from churnlab.operators.windows import complete_rows, customer_base
from churnlab.sources.storage import stored
from churnlab.sources.tables import CUSTOMER_COLUMNS, REQUIRED_COLUMNS

ATTRIBUTES = {c: F.col(c) for c in CUSTOMER_COLUMNS if REQUIRED_COLUMNS["customers"][c] == "string"} | {
    "customer_lifetime_category": bands.customer_lifetime_category("tenure_months"),
    "customer_value_segment": bands.customer_value_segment("monthly_charges")}


def _combinations(items: Column, base: int, most: int) -> Column:
    """A number for each combination of one to ``most`` items, the items being its digits."""
    def from_each(rest: Column, prefix: Column, more: int) -> Column:
        def grow(item: Column, at: Column) -> Column:
            key = prefix * base + item
            if more == 1:
                return F.array(key)
            return F.concat(F.array(key), from_each(F.slice(rest, at + 2, F.size(rest)), key, more - 1))

        return F.flatten(F.transform(rest, grow))

    return from_each(items, F.lit(0).cast("long"), most)


def churn_cohorts(customers: DataFrame, as_of=None, min_share: float = 1, min_churn_rate: float = 70,
                  most: int = 3) -> DataFrame:
    """Every combination of values of up to ``most`` attributes whose customers churn.

    Counted are the labelled customers of the feature table's population. A cohort needs
    ``min_share`` percent of them and a churn rate of ``min_churn_rate`` percent; both are compared
    unrounded. Values count as they are stored, and NULL is no value. Returns cohort (such as
    ``contract_type=One year & gender=Male``, attributes by name), attributes, customers, churned and
    churn_rate_percent.
    """
    names = sorted(ATTRIBUTES)
    rows = complete_rows(customer_base(customers, as_of)).where("churn_flag is not null")
    profiles = stored(rows.groupBy(*[ATTRIBUTES[name].alias(name) for name in names]).agg(
        F.count("*").alias("n"), F.count_if(F.col("churn_flag") == 1).alias("gone")), "customer_profiles")
    least = (profiles.agg(F.sum("n")).first()[0] or 0) * min_share / 100

    values = F.explode(F.array(*[F.struct(F.lit(i).alias("at"), F.col(name).alias("value"))
                                 for i, name in enumerate(names)])).alias("item")
    # At most 100 / min_share values of an attribute are frequent, so their list is short.
    frequent = sorted((r["at"], r["value"]) for r in
                      profiles.select(values, "n").groupBy("item.at", "item.value").agg(F.sum("n").alias("n"))
                      .where((F.col("n") >= least) & F.col("value").isNotNull()).collect())
    schema = "cohort string, attributes int, customers long, churned long, churn_rate_percent decimal(5,2)"
    if not frequent:
        return customers.sparkSession.createDataFrame([], schema)
    numbers = [F.create_map(*[F.lit(x) for k, (at, value) in enumerate(frequent, 1) if at == i for x in (value, k)])
               for i in range(len(names)) if any(at == i for at, _ in frequent)]
    used = [name for i, name in enumerate(names) if any(at == i for at, _ in frequent)]
    items = F.array_compact(F.array(*[F.try_element_at(number, F.col(name)).cast("long")
                                      for number, name in zip(numbers, used, strict=True)]))
    base = len(frequent) + 1
    found = (profiles.select(F.explode(_combinations(items, base, most)).alias("key"), "n", "gone")
             .groupBy("key").agg(F.sum("n").alias("customers"), F.sum("gone").alias("churned"))
             .where((F.col("customers") >= least) & (100 * F.col("churned") >= min_churn_rate * F.col("customers"))))
    digits = F.filter(F.array(*[F.floor(F.col("key") / base ** i) % base for i in reversed(range(most))]),
                      lambda digit: digit > 0)
    label = F.array(*[F.lit(f"{names[at]}={value}") for at, value in frequent])
    return found.select(
        F.array_join(F.transform(digits, lambda d: F.element_at(label, d.cast("int"))), " & ").alias("cohort"),
        F.size(digits).alias("attributes"), "customers", "churned",
        percent_half_up("churned", "customers").alias("churn_rate_percent"))
