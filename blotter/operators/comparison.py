"""Before-and-after comparisons: period rates and two-sample t-tests.

A t-test needs only per-sample count, mean and variance, so the whole test is
one conditional aggregation and a closed-form p-value; samples never leave
the executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.stats import student_t_two_sided_p
from blotter.session import materialize


def label_period(day: Column, cutoff: dt.date) -> Column:
    """'first' for dates on or before the cutoff, 'second' after; NULL dates
    get no period."""
    return F.when(day <= F.lit(cutoff), F.lit("first")).when(day > F.lit(cutoff), F.lit("second"))


def period_rates(timed: DataFrame, key: str, cutoff: dt.date, by: list[str] | None = None) -> DataFrame:
    """Per (by, period, key, month of year): incidents over the number of
    distinct years having incidents anywhere in that period.

    A cutoff inside a year makes that year count in both periods. Counts per
    year are stored once; both the cells and the numbers of years come from
    them, so the incidents are merged a single time.
    """
    by = list(by or [])
    labelled = timed.withColumn("period", label_period(F.col("day"), cutoff))
    yearly = materialize(labelled.groupBy(*by, "period", key, "month", "yr").agg(F.count(F.lit(1)).alias("n")))
    cells = yearly.groupBy(*by, "period", key, "month").agg(F.sum("n").alias("n"))
    years = yearly.groupBy(*by, "period").agg(F.count_distinct("yr").alias("years"))
    out = cells.join(years, on=[*by, "period"], how="inner")
    return out.select(*by, "period", key, "month", "n", "years", (F.col("n") / F.col("years")).alias("rate"))


def two_sample_ttest(df: DataFrame, value: str, is_first: Column, by: list[str] | None = None) -> DataFrame:
    """Pooled-variance two-sample t-test of ``value``: sample 1 where
    ``is_first`` holds, sample 2 where it is false.

    Output: by, n1, n2, mean_diff, t, df, p (two-sided). t and p are NULL
    when df < 1 or the pooled variance is 0.
    """
    by = list(by or [])
    v = F.col(value).cast("double")
    first = F.coalesce(is_first, F.lit(False))
    second = F.coalesce(~is_first, F.lit(False))
    stats = df.groupBy(*by).agg(
        F.count(F.when(first, v)).alias("n1"),
        F.count(F.when(second, v)).alias("n2"),
        F.avg(F.when(first, v)).alias("m1"),
        F.avg(F.when(second, v)).alias("m2"),
        F.var_pop(F.when(first, v)).alias("v1"),
        F.var_pop(F.when(second, v)).alias("v2"),
    )
    n1, n2 = F.col("n1"), F.col("n2")
    dof = (n1 + n2 - 2).cast("double")
    # Sums of squared deviations; an empty sample contributes 0.
    ss = F.coalesce(F.col("v1") * n1, F.lit(0.0)) + F.coalesce(F.col("v2") * n2, F.lit(0.0))
    pooled = F.try_divide(ss, dof)
    diff = F.col("m1") - F.col("m2")
    ok = (dof >= 1) & (pooled > 0)
    t = F.when(ok, F.try_divide(diff, F.sqrt(pooled * (F.try_divide(F.lit(1.0), n1) + F.try_divide(F.lit(1.0), n2)))))
    out = stats.select(*by, n1, n2, diff.alias("mean_diff"), t.alias("t"), dof.alias("df"))
    return out.withColumn("p", student_t_two_sided_p(F.col("t"), F.col("df")))


def rate_ttest(timed: DataFrame, key: str, cutoff: dt.date, by: list[str] | None = None) -> DataFrame:
    """t-test of first-period against second-period cell rates."""
    rates = period_rates(timed, key, cutoff, by)
    return two_sample_ttest(rates, "rate", F.col("period") == "first", by)
