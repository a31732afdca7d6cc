"""Distribution statistics, outlier trimming and map tables.

These run over aggregated tables such as the country-year precipitation
means (one row per country and year), where exact quantiles are
affordable. Scalar results (bounds, fences) are computed as scalar
subqueries of the same plan, so nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationkit.functions.columns import interpolated_quantile
from stationkit.operators.ranking import global_row_number


def _values(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("x"))


def describe_column(df: DataFrame, col: str) -> DataFrame:
    """One row: count, mean, sample standard deviation, min and max of ``col``.

    Unlike ``DataFrame.describe`` the values stay typed.
    """
    x = _values(df, col)
    return x.agg(F.count("x").alias("n"), F.avg("x").alias("mean"),
                 F.stddev_samp("x").alias("stddev"), F.min("x").alias("min"),
                 F.max("x").alias("max"))


def distribution_summary(df: DataFrame, col: str) -> DataFrame:
    """One row: min, q1, median, mean, q3 and max with interpolated quartiles."""
    x = _values(df, col)
    return x.agg(F.min("x").alias("min"),
                 interpolated_quantile("x", 0.25).alias("q1"),
                 interpolated_quantile("x", 0.5).alias("median"),
                 F.avg("x").alias("mean"),
                 interpolated_quantile("x", 0.75).alias("q3"),
                 F.max("x").alias("max"))


def outlier_fence(df: DataFrame, col: str, k: float = 1.0) -> DataFrame:
    """One row: q1, q3, iqr, mean and the upper fence ``q3 + k * iqr``."""
    if k < 0:
        raise ValueError("k must not be negative")
    x = _values(df, col)
    q = x.agg(interpolated_quantile("x", 0.25).alias("q1"),
              interpolated_quantile("x", 0.75).alias("q3"),
              F.avg("x").alias("mean"))
    iqr = F.col("q3") - F.col("q1")
    return q.select("q1", "q3", iqr.alias("iqr"), "mean",
                    (F.col("q3") + F.lit(float(k)) * iqr).alias("upper"))


def trim_outliers(df: DataFrame, col: str, lower: float = 0.0, upper: float | None = None,
                  k: float = 1.0) -> DataFrame:
    """Rows with ``lower < col < upper``, both strict; NULLs go.

    Without ``upper`` the fence of :func:`outlier_fence` is used, computed
    over the same input as a scalar subquery.
    """
    if upper is None:
        bound: Column = outlier_fence(df, col, k).select("upper").scalar()
    else:
        bound = F.lit(float(upper))
    c = F.col(col)
    return df.where((c > F.lit(float(lower))) & (c < bound))


def histogram(df: DataFrame, col: str, bins: int = 15) -> DataFrame:
    """Equal-width bin counts over ``[min, max]``: ``bin, lower, upper, n, mean``.

    Bins are numbered from 1 and the maximum falls in the last bin. When all
    values are equal they share bin 1 with ``lower = upper = min``. Empty
    bins are omitted; ``mean`` is the mean of all values on every row.
    """
    if bins < 1:
        raise ValueError("bins must be at least 1")
    x = _values(df, col)
    lo = x.select(F.min("x")).scalar()
    hi = x.select(F.max("x")).scalar()
    mean = x.select(F.avg("x")).scalar()
    width = (hi - lo) / F.lit(float(bins))
    raw = F.floor((F.col("x") - lo) / width).cast("int") + 1
    b = F.when(hi == lo, F.lit(1)).otherwise(F.least(raw, F.lit(bins)))
    counts = x.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    lower = F.when(hi == lo, lo).otherwise(lo + (F.col("bin") - 1) * width)
    upper = F.when(hi == lo, lo).otherwise(lo + F.col("bin") * width)
    return counts.select(F.col("bin").cast("int").alias("bin"), lower.alias("lower"),
                         upper.alias("upper"), "n", mean.alias("mean"))


def group_mean(df: DataFrame, keys: list[str], col: str, out: str) -> DataFrame:
    """Unweighted mean of ``col`` per group, largest first."""
    return (df.groupBy(*keys).agg(F.avg(col).alias(out))
            .orderBy(F.desc_nulls_last(out), *[F.asc_nulls_first(k) for k in keys]))


def region_ordinals(regions: DataFrame, name_col: str = "name", code_col: str = "fips") -> DataFrame:
    """Each region's 0-based position when ordered by name, then code."""
    ranked = global_row_number(regions, [F.col(name_col), F.col(code_col)], "_pos")
    return ranked.withColumn("num", F.col("_pos") - 1).drop("_pos")


def map_values(values: DataFrame, regions: DataFrame, value_col: str,
               code_col: str = "country_code") -> DataFrame:
    """Values matched to map regions by code: ``country_code, country_name, num, value``.

    The region supplies the name and its ordinal; unmatched rows on either
    side drop out.
    """
    reg = region_ordinals(regions).select(F.col("fips"), F.col("name").alias("_region_name"), "num")
    v = values.select(F.col(code_col).alias("country_code"), F.col(value_col).alias("value"))
    return (v.join(reg, v["country_code"] == reg["fips"], "inner")
            .select("country_code", F.col("_region_name").alias("country_name"),
                    F.col("num").cast("bigint").alias("num"), "value"))


def top_rows(values: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` map rows by value (largest first, NULL last), then code, then num."""
    if k < 0:
        raise ValueError("k must not be negative")
    return (values.orderBy(F.desc_nulls_last("value"), F.asc_nulls_first("country_code"),
                           F.asc_nulls_first("num"))
            .limit(k))
