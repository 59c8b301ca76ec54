"""Distributed hypothesis tests built from aggregates.

Statistics come from one or two aggregation passes (rank sums for the rank
tests, moments for the t test); only the final p-value of each already
aggregated row goes through a small vectorised Python function, because Spark
SQL has no error or incomplete gamma/beta function.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.operators.quantiles import attach_row, null_safe_join, rank_sums


# ---------------------------------------------------------------------------
# Distribution tails (scalar helpers, applied to aggregated rows only)
# ---------------------------------------------------------------------------


def beta_fraction(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function, worked out from its last term to the first.

    The number of terms that matter grows with the square root of the larger parameter.
    """
    rest = 1.0
    for m in range(100 + int(5 * math.sqrt(max(a, b))), 0, -1):
        even = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        odd = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        rest = 1 + even / (1 + odd / rest)
    return 1 / (1 - (a + b) * x / (a + 1) / rest)


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta function I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    front = math.exp(lbeta + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return front * beta_fraction(a, b, x) / a
    return 1.0 - front * beta_fraction(b, a, 1.0 - x) / b


def gammaincc(s: float, x: float) -> float:
    """Regularised upper incomplete gamma function Q(s, x)."""
    if x <= 0.0:
        return 1.0
    lg = math.lgamma(s)
    if x < s + 1.0:
        term = total = 1.0 / s
        ap = s
        for _ in range(100000):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        return max(0.0, 1.0 - total * math.exp(-x + s * math.log(x) - lg))
    tiny = 1e-300
    b = x + 1.0 - s
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 100000):
        an = -i * (i - s)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return math.exp(-x + s * math.log(x) - lg) * h


def normal_two_sided(z: float) -> float:
    """Two-sided normal tail 2 * P(Z > z), capped at 1."""
    return min(1.0, math.erfc(z / math.sqrt(2.0)))


def t_two_sided(t: float, dof: float) -> float:
    """Two-sided Student t tail for ``t`` with ``dof`` degrees of freedom."""
    return betainc(dof / 2.0, 0.5, dof / (dof + t * t))


def chi2_sf(x: float, dof: float) -> float:
    """Upper tail of the chi-square distribution."""
    return gammaincc(dof / 2.0, x / 2.0)


def _vectorised(fn, *args: pd.Series) -> pd.Series:
    frame = pd.concat(args, axis=1)
    return frame.apply(
        lambda r: None if r.isna().any() else float(fn(*r.tolist())), axis=1
    ).astype("float64")


@F.pandas_udf(T.DoubleType())
def _normal_p(z: pd.Series) -> pd.Series:
    return _vectorised(normal_two_sided, z)


@F.pandas_udf(T.DoubleType())
def _t_p(t: pd.Series, dof: pd.Series) -> pd.Series:
    return _vectorised(t_two_sided, t, dof)


@F.pandas_udf(T.DoubleType())
def _chi2_p(x: pd.Series, dof: pd.Series) -> pd.Series:
    return _vectorised(chi2_sf, x, dof)


# ---------------------------------------------------------------------------
# Tests
# ---------------------------------------------------------------------------


def correlation(df: DataFrame, x: str, y: str) -> DataFrame:
    """Pearson correlation over complete pairs; NULL if n < 2 or a variance is 0."""
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    agg = pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp(F.col(x).cast("double"), F.col(y).cast("double")).alias("__cov"),
        F.stddev_samp(F.col(x).cast("double")).alias("__sx"),
        F.stddev_samp(F.col(y).cast("double")).alias("__sy"),
    )
    ok = (F.col("n") >= 2) & (F.col("__sx") > 0) & (F.col("__sy") > 0)
    return agg.select(
        "n", F.when(ok, F.try_divide(F.col("__cov"), F.col("__sx") * F.col("__sy"))).alias("correlation")
    )


def mann_whitney(df: DataFrame, value: str, sample: str, keys: Sequence[str] = ()) -> DataFrame:
    """Two-sided Mann-Whitney U test per group of ``keys``.

    ``sample`` holds 1 or 2 (rows with another value or NULL are in neither
    sample).  U is that of sample 1, ``R1 - n1(n1+1)/2``, with midranks over
    both samples; p uses the normal approximation with tie and continuity
    corrections.  Returns keys, n_1, n_2, u_statistic, p_value.
    """
    data = df.where(F.col(sample).isin(1, 2))
    per_group, per_key = rank_sums(data, keys, sample, value)
    wide = per_group.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(F.col(sample) == 1, F.col("n_g"))), F.lit(0)).alias("n_1"),
        F.coalesce(F.sum(F.when(F.col(sample) == 2, F.col("n_g"))), F.lit(0)).alias("n_2"),
        F.sum(F.when(F.col(sample) == 1, F.col("rank_sum"))).alias("__r1"),
    )
    joined = null_safe_join(wide, per_key, keys) if keys else attach_row(wide, per_key)
    n1, n2 = F.col("n_1").cast("double"), F.col("n_2").cast("double")
    big_n = n1 + n2
    u1 = F.col("__r1") - n1 * (n1 + 1) / 2
    var = n1 * n2 / 12.0 * ((big_n + 1) - F.col("ties") / (big_n * (big_n - 1)))
    ok = (F.col("n_1") > 0) & (F.col("n_2") > 0) & (var > 0)
    z = (F.abs(u1 - n1 * n2 / 2.0) - 0.5) / F.sqrt(var)
    out = joined.select(
        *keys,
        F.col("n_1").cast("long").alias("n_1"),
        F.col("n_2").cast("long").alias("n_2"),
        F.when(ok, u1).alias("u_statistic"),
        F.when(ok, z).alias("__z"),
    )
    return out.withColumn("p_value", F.when(F.col("__z").isNotNull(), _normal_p(F.col("__z")))).drop("__z")


def kruskal_wallis(df: DataFrame, value: str, group: str, levels: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Tie-corrected Kruskal-Wallis H test across ``levels`` of ``group``.

    Returns keys, n_<i> per level (1-based, in ``levels`` order), statistic and
    p_value (chi-square, len(levels) - 1 degrees of freedom).  NULL when a
    level is empty or every value is tied.
    """
    data = df.where(F.col(group).isin(*levels))
    per_group, per_key = rank_sums(data, keys, group, value)
    aggs = []
    for i, lvl in enumerate(levels, start=1):
        aggs.append(F.coalesce(F.sum(F.when(F.col(group) == lvl, F.col("n_g"))), F.lit(0)).alias(f"n_{i}"))
    aggs.append(F.sum(F.col("rank_sum") * F.col("rank_sum") / F.col("n_g")).alias("__r2n"))
    wide = per_group.groupBy(*keys).agg(*aggs)
    joined = null_safe_join(wide, per_key, keys) if keys else attach_row(wide, per_key)
    n = F.col("n").cast("double")
    h_raw = 12.0 / (n * (n + 1)) * F.col("__r2n") - 3 * (n + 1)
    denom = 1 - F.col("ties") / (n * n * n - n)
    ok = F.lit(True)
    for i in range(1, len(levels) + 1):
        ok = ok & (F.col(f"n_{i}") > 0)
    ok = ok & (denom > 0)
    h = F.when(ok, h_raw / denom)
    out = joined.select(*keys, *[F.col(f"n_{i}").cast("long").alias(f"n_{i}") for i in range(1, len(levels) + 1)],
                        h.alias("statistic"))
    return out.withColumn(
        "p_value",
        F.when(F.col("statistic").isNotNull(), _chi2_p(F.col("statistic"), F.lit(float(len(levels) - 1)))),
    )


def t_test_one_sample(df: DataFrame, value: str, mu: float = 0.0, keys: Sequence[str] = ()) -> DataFrame:
    """Two-sided one-sample t test of the non-NULL values against ``mu``.

    Returns keys, n, mean, t_statistic, p_value; t and p are NULL if n < 2 or
    the sample standard deviation is 0.
    """
    v = F.col(value).cast("double")
    data = df.where(v.isNotNull() & ~F.isnan(v))
    agg = data.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("__s")
    )
    ok = (F.col("n") >= 2) & (F.col("__s") > 0)
    t = F.when(ok, (F.col("mean") - F.lit(mu)) / (F.col("__s") / F.sqrt(F.col("n").cast("double"))))
    out = agg.select(*keys, "n", "mean", t.alias("t_statistic"))
    return out.withColumn(
        "p_value",
        F.when(F.col("t_statistic").isNotNull(), _t_p(F.col("t_statistic"), (F.col("n") - 1).cast("double"))),
    )


def significant(p: Column, alpha: float = 0.05) -> Column:
    """p < alpha; NULL p is not significant."""
    return F.coalesce(p < alpha, F.lit(False))


def mann_whitney_membership(
    df: DataFrame, value: str, members: Column, groups: DataFrame, group: str = "group"
) -> DataFrame:
    """Two-sided Mann-Whitney U test of members against all other rows, per listed group.

    Both samples together are every row with a non-NULL ``value``, so one set
    of midranks over the whole table serves every group: the member rank sum
    is the member weights times those midranks.  Returns group, n_1 (members),
    n_2 (the rest), u_statistic and p_value, as :func:`mann_whitney`.
    """
    from paylens.operators.quantiles import midranks
    from paylens.operators.summaries import membership_counts

    members_w, _ = membership_counts(df, value, members, groups, group)
    ranks = midranks(df.where(F.col(value).isNotNull()), [], value)
    totals = ranks.agg(F.sum("w").alias("__n"), F.sum(F.col("w").cast("double") ** 3 - F.col("w")).alias("__ties"))
    r1 = members_w.join(ranks.select(value, "midrank"), value).groupBy(group).agg(
        F.sum("w").alias("n_1"), F.sum(F.col("w") * F.col("midrank")).alias("__r1"))
    joined = attach_row(groups.select(group).join(r1, group, "left"), totals, how="inner")
    n1 = F.coalesce(F.col("n_1"), F.lit(0)).cast("double")
    big_n = F.col("__n").cast("double")
    n2 = big_n - n1
    u1 = F.coalesce(F.col("__r1"), F.lit(0.0)) - n1 * (n1 + 1) / 2
    var = n1 * n2 / 12.0 * ((big_n + 1) - F.col("__ties") / (big_n * (big_n - 1)))
    ok = (n1 > 0) & (n2 > 0) & (var > 0)
    z = (F.abs(u1 - n1 * n2 / 2.0) - 0.5) / F.sqrt(var)
    out = joined.select(
        group, n1.cast("long").alias("n_1"), n2.cast("long").alias("n_2"),
        F.when(ok, u1).alias("u_statistic"), F.when(ok, z).alias("__z"),
    )
    return out.withColumn("p_value", F.when(F.col("__z").isNotNull(), _normal_p(F.col("__z")))).drop("__z")
