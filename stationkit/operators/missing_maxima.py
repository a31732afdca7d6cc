"""Estimating the maximum temperature of days that only have a minimum.

A station's days of one calendar month have a usual maximum and a usual
minimum. The estimate starts from the usual maximum and follows the day's
minimum by a slope learned within these groups (a fixed-effects regression).
Where a station has few such days, the estimate leans towards the day's
minimum plus the mean daily range of all stations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MISSING, TEST = "missing", "test"


def estimate_missing_maxima(days: DataFrame, test_year: int = 2020, prior_days: float = 2.0) -> DataFrame:
    """Estimates for days without a maximum, and for the later days that test the model.

    Returns ``station_id, date, kind, tmin, tmax_estimate`` and, for tests,
    the true ``tmax`` and the ``simple_guess`` that the model has to beat. The
    model learns only from days before ``test_year``; without any, the
    estimate is the minimum itself. ``prior_days`` is the weight of the simple
    guess, counted in days.

    What is learned from all days together are two numbers; the groups hold
    twelve rows per station.
    """
    if prior_days <= 0:
        raise ValueError("prior_days must be positive")
    group = ["station_id", F.month("date").alias("_month")]
    paired = F.col("tmax").isNotNull() & F.col("tmin").isNotNull()
    usual = (days.where(paired & (F.col("year") < test_year)).groupBy(*group)
             .agg(F.count(F.lit(1)).alias("_n"), F.avg("tmax").alias("_tmax"), F.avg("tmin").alias("_tmin"),
                  F.covar_pop("tmax", "tmin").alias("_cov"), F.var_pop("tmin").alias("_var"))
             .checkpoint(eager=True))
    n = F.col("_n")
    learned = usual.agg((F.sum(n * (F.col("_tmax") - F.col("_tmin"))) / F.sum(n)).alias("daily_range"),
                        F.try_divide(F.sum(n * F.col("_cov")), F.sum(n * F.col("_var"))).alias("slope")).first()
    guess = F.col("tmin") + float(learned.daily_range or 0.0)
    followed = F.col("_tmax") + float(learned.slope or 0.0) * (F.col("tmin") - F.col("_tmin"))
    estimate = F.coalesce((n * followed + prior_days * guess) / (n + prior_days), guess)
    kind = (F.when(F.col("tmax").isNull(), MISSING).when(F.col("year") >= test_year, TEST))
    asked = (days.where(F.col("tmin").isNotNull()).withColumn("kind", kind).where(F.col("kind").isNotNull())
             .select("station_id", "date", "kind", "tmin", "tmax", F.month("date").alias("_month")))
    # Columns of the groups are renamed in ``usual`` only, so the day's own values stay apart.
    return (asked.join(usual, ["station_id", "_month"], "left")
            .select("station_id", "date", "kind", "tmin", estimate.alias("tmax_estimate"), "tmax", guess.alias("simple_guess")))


def estimate_errors(estimates: DataFrame) -> DataFrame:
    """One row: test days, and the mean absolute error of the estimates and of the simple guess."""
    return (estimates.where(F.col("kind") == TEST)
            .agg(F.count(F.lit(1)).alias("n_test_days"),
                 F.avg(F.abs(F.col("tmax_estimate") - F.col("tmax"))).alias("mean_error"),
                 F.avg(F.abs(F.col("simple_guess") - F.col("tmax"))).alias("mean_guess_error")))
