"""Aggregations, frequency tables, histograms, densities and box statistics.

All operators take column names and return DataFrames; nothing here knows
about salaries.  Quantiles come from :mod:`paylens.operators.quantiles`, so
they are exact and safe for hot groups.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.operators.quantiles import attach_row, null_safe_join, quantiles


def _valid(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))


def profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: position (from 1), Spark type name, rows, missing (NULL) count and percent.

    Columns asked for but absent come back with ``present = false`` and NULL
    counts.  One aggregate scans the table once.
    """
    names = list(columns) if columns is not None else list(df.columns)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    present = [c for c in names if c in df.columns]
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(F.col(f"`{c}`").isNull()).alias(f"__m{i}") for i, c in enumerate(present)]
    counts = df.agg(*aggs)
    entries = []
    for pos, c in enumerate(names, start=1):
        if c in df.columns:
            idx = present.index(c)
            entries.append(
                F.struct(
                    F.lit(pos).alias("position"),
                    F.lit(c).alias("column_name"),
                    F.lit(types[c]).alias("data_type"),
                    F.lit(True).alias("present"),
                    F.col(f"__m{idx}").cast("long").alias("missing"),
                )
            )
        else:
            entries.append(
                F.struct(
                    F.lit(pos).alias("position"),
                    F.lit(c).alias("column_name"),
                    F.lit(None).cast("string").alias("data_type"),
                    F.lit(False).alias("present"),
                    F.lit(None).cast("long").alias("missing"),
                )
            )
    out = counts.select(F.col("__rows").alias("rows"), F.explode(F.array(*entries)).alias("e")).select(
        "e.position", "e.column_name", "e.data_type", "e.present", "rows", "e.missing"
    )
    return out.withColumn("pct_missing", F.try_divide(100.0 * F.col("missing"), F.col("rows")))


def attrition(df: DataFrame, steps: Sequence[tuple[str, Column]]) -> DataFrame:
    """Rows left after each cumulative filter, as one aggregate over the input.

    ``steps`` lists (name, predicate); step 1 is the unfiltered input.  Each
    predicate applies on top of the earlier ones.  Returns step, name,
    rows_in, rows_out, dropped and pct_dropped (NULL when rows_in is 0).
    """
    conds: list[Column] = []
    aggs = [F.count(F.lit(1)).alias("__c0")]
    running = F.lit(True)
    for i, (_, pred) in enumerate(steps, start=1):
        running = running & F.coalesce(pred, F.lit(False))
        conds.append(running)
        aggs.append(F.count_if(running).alias(f"__c{i}"))
    counts = df.agg(*aggs)
    entries = []
    for i, (name, _) in enumerate(steps, start=1):
        rows_in = F.col(f"__c{i - 1}") if i > 1 else F.col("__c0")
        rows_out = F.col(f"__c{i}")
        entries.append(
            F.struct(
                F.lit(i).alias("step"),
                F.lit(name).alias("name"),
                rows_in.cast("long").alias("rows_in"),
                rows_out.cast("long").alias("rows_out"),
            )
        )
    out = counts.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    return out.withColumn("dropped", F.col("rows_in") - F.col("rows_out")).withColumn(
        "pct_dropped", F.try_divide(100.0 * F.col("dropped"), F.col("rows_in"))
    )


def frequencies(df: DataFrame, col: str, name: str = "count") -> DataFrame:
    """Non-NULL value frequencies of one column (map-side combined)."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(name))


def top_k(counts: DataFrame, k: int, metric: str, tiebreak: str, rank: str = "rank") -> DataFrame:
    """The ``k`` rows with the largest ``metric``, ties by ``tiebreak`` ascending, ranked 1..k.

    ``orderBy().limit()`` plans as a take-ordered operator: each task keeps
    its own top k and only those reach the final merge.
    """
    top = counts.orderBy(F.col(metric).desc(), F.col(tiebreak).asc()).limit(k)
    w = Window.orderBy(F.col(metric).desc(), F.col(tiebreak).asc())
    # The window runs over at most k rows that already sit in one partition.
    return top.withColumn(rank, F.row_number().over(w))


def top_categories(df: DataFrame, col: str, k: int) -> DataFrame:
    """The ``k`` most frequent non-NULL values of ``col``, ties ascending, with counts and rank."""
    return top_k(frequencies(df, col), k, "count", col)


def top_values(df: DataFrame, col: str, k: int) -> list:
    """The ``k`` most frequent non-NULL values of ``col``, ties ascending, collected to the driver.

    At most ``k`` values leave the cluster; later plans use them as literals,
    which keeps those plans flat and turns the membership test into a plain
    filter that can reach the scan.
    """
    return [r[col] for r in top_categories(df, col, k).select(col).collect()]


def keep_top_categories(df: DataFrame, col: str, k: int) -> DataFrame:
    """Rows whose ``col`` is among its ``k`` most frequent non-NULL values."""
    top = top_values(df, col, k)
    return df.where(F.col(col).isin(*top)) if top else df.where(F.lit(False))


def lump_rare(df: DataFrame, col: str, k: int, out: str, other: str = "Other") -> DataFrame:
    """Copy ``col`` into ``out`` for its ``k`` most frequent values; the rest and NULL become ``other``."""
    top = top_values(df, col, k)
    keep = F.col(col).isin(*top) if top else F.lit(False)
    return df.withColumn(out, F.when(keep, F.col(col)).otherwise(F.lit(other)))


def token_counts(df: DataFrame, array_col: str, name: str = "token", count: str = "mentions") -> DataFrame:
    """Count every array item; an item repeated within one row counts again."""
    return (
        df.select(F.explode(F.col(array_col)).alias(name))
        .where(F.col(name).isNotNull())
        .groupBy(name)
        .agg(F.count(F.lit(1)).alias(count))
    )


def top_tokens(df: DataFrame, array_col: str, k: int, name: str = "token", count: str = "mentions") -> DataFrame:
    """The ``k`` most frequent array items, ties by item ascending, ranked 1..k."""
    return top_k(token_counts(df, array_col, name, count), k, count, name)


def group_summary(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    stats: Sequence[str] = ("count", "mean", "median", "std", "min", "max"),
    names: Mapping[str, str] | None = None,
    quantile_probs: Mapping[str, float] | None = None,
) -> DataFrame:
    """Named statistics of ``value`` per group; NULL group keys are left out.

    ``count`` counts rows of the group (NULL values included); the rest skip
    NULL values.  ``median`` and ``quantile_probs`` are exact and interpolated.
    """
    names = dict(names or {})

    def nm(stat: str) -> str:
        return names.get(stat, stat)

    base = df.where(F.lit(True) if not keys else F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)))
    v = F.when(_valid(value), F.col(value).cast("double"))
    plain = {
        "count": F.count(F.lit(1)).alias(nm("count")),
        "mean": F.avg(v).alias(nm("mean")),
        "std": F.stddev_samp(v).alias(nm("std")),
        "min": F.min(v).alias(nm("min")),
        "max": F.max(v).alias(nm("max")),
        "sum": F.sum(v).alias(nm("sum")),
    }
    aggs = [plain[s] for s in stats if s in plain]
    probs = dict(quantile_probs or {})
    if "median" in stats:
        probs[nm("median")] = 0.5
    grouped = base.groupBy(*keys).agg(*aggs) if aggs else base.select(*keys).distinct()
    if not probs:
        return grouped
    q = quantiles(base, keys, value, probs, count_name=None)
    if not keys:
        return attach_row(grouped, q)
    return null_safe_join(grouped, q, keys, "left")


def share_within(df: DataFrame, group: Sequence[str], category: str) -> DataFrame:
    """Count per (group, category), the group total and percent of it.

    The total is a window sum over the already aggregated counts, so the
    window holds only the categories of one group.
    """
    counts = df.groupBy(*group, category).agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy(*group)
    return counts.withColumn("total", F.sum("count").over(w)).withColumn(
        "pct", 100.0 * F.col("count") / F.col("total")
    )


def histogram(
    df: DataFrame,
    value: str,
    bins: int | Column,
    keys: Sequence[str] = (),
    min_values: int = 1,
) -> DataFrame:
    """Equal-width histogram of ``value`` over [min, max], per group of ``keys``.

    Bin b (1..B) covers [min + (b-1)w, min + bw); the last bin also holds max.
    A constant column widens the range by 0.5 each side.  Empty bins appear
    with count 0; a group with fewer than ``min_values`` values gives no rows.
    ``bins`` may be a column expression over the per-group value count
    ``__n`` (for an adaptive bin count).
    """
    data = df.where(_valid(value)).select(*keys, F.col(value).cast("double").alias("__v"))
    bounds = data.groupBy(*keys).agg(
        F.min("__v").alias("__min"), F.max("__v").alias("__max"), F.count(F.lit(1)).alias("__n")
    )
    b = F.lit(bins) if isinstance(bins, int) else bins
    bounds = (
        bounds.withColumn("__bins", b.cast("int"))
        .withColumn("__lo", F.when(F.col("__min") == F.col("__max"), F.col("__min") - 0.5).otherwise(F.col("__min")))
        .withColumn("__hi", F.when(F.col("__min") == F.col("__max"), F.col("__max") + 0.5).otherwise(F.col("__max")))
        .where((F.col("__bins") > 0) & (F.col("__n") >= min_values))
    )
    width = (F.col("__hi") - F.col("__lo")) / F.col("__bins")
    idx = F.least(F.floor((F.col("__v") - F.col("__lo")) / width).cast("int") + 1, F.col("__bins"))
    if keys:
        tagged = null_safe_join(data, bounds.select(*keys, "__lo", "__hi", "__bins"), keys)
    else:
        tagged = attach_row(data, bounds.select("__lo", "__hi", "__bins"), how="inner")
    counts = tagged.groupBy(*keys, idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = bounds.select(
        *keys, "__lo", "__hi", "__bins", "__n", F.explode(F.sequence(F.lit(1), F.col("__bins"))).alias("bin")
    )
    full = null_safe_join(grid, counts, [*keys, "bin"], "left") if keys else grid.join(counts, "bin", "left")
    w = (F.col("__hi") - F.col("__lo")) / F.col("__bins")
    return full.select(
        *keys,
        F.col("bin").cast("int").alias("bin"),
        (F.col("__lo") + (F.col("bin") - 1) * w).alias("bin_low"),
        F.when(F.col("bin") == F.col("__bins"), F.col("__hi")).otherwise(F.col("__lo") + F.col("bin") * w).alias(
            "bin_high"
        ),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        F.col("__n").alias("values"),
    )


def density(df: DataFrame, value: str, points: int = 200, bins_for_scale: int = 60, name: str = "x") -> DataFrame:
    """Gaussian kernel density on an even grid over [min, max], Scott-style bandwidth.

    h = s * n^(-1/5) with s the sample standard deviation.  ``scaled`` turns the
    density into counts per bin of a ``bins_for_scale``-bin histogram.  No rows
    when n < 2 or s = 0.

    Repeated values collapse to (value, count) pairs first.  Each task then adds
    the kernels of its pairs onto the ``points`` grid with numpy and emits one
    partial sum per grid point, so only ``points`` rows per task are shuffled
    and no value-by-grid pairs are ever materialised as rows.
    """
    data = df.where(_valid(value)).select(F.col(value).cast("double").alias("__v"))
    counts = data.groupBy("__v").agg(F.count(F.lit(1)).alias("__c"))
    stats = data.agg(
        F.count(F.lit(1)).alias("__n"),
        F.stddev_samp("__v").alias("__s"),
        F.min("__v").alias("__min"),
        F.max("__v").alias("__max"),
    ).where((F.col("__n") >= 2) & (F.col("__s") > 0))
    stats = stats.withColumn("__h", F.col("__s") * F.pow(F.col("__n").cast("double"), -0.2))
    tagged = attach_row(counts, stats.select("__n", "__h", "__min", "__max"), how="inner")

    def partial_sums(batches):
        import numpy as np
        import pandas as pd

        for pdf in batches:
            if pdf.empty:
                continue
            lo, hi, h = pdf["__min"].iloc[0], pdf["__max"].iloc[0], pdf["__h"].iloc[0]
            grid = lo + np.arange(points) * (hi - lo) / (points - 1)
            z = (grid[:, None] - pdf["__v"].to_numpy()[None, :]) / h
            k = (np.exp(-0.5 * z * z) * pdf["__c"].to_numpy()[None, :]).sum(axis=1)
            yield pd.DataFrame({"point": np.arange(1, points + 1, dtype="int32"), "__k": k})

    partial = tagged.mapInPandas(partial_sums, "point int, __k double")
    kern = partial.groupBy("point").agg(F.sum("__k").alias("__k"))
    out = attach_row(kern, stats, how="inner")
    x = F.col("__min") + (F.col("point") - 1) * (F.col("__max") - F.col("__min")) / (points - 1)
    dens = F.col("__k") / (F.col("__n") * F.col("__h") * F.lit(math.sqrt(2 * math.pi)))
    return out.select(
        F.col("point").cast("int").alias("point"),
        x.alias(name),
        dens.alias("density"),
        (dens * F.col("__n") * (F.col("__max") - F.col("__min")) / bins_for_scale).alias("scaled"),
    )


def box_stats(df: DataFrame, keys: Sequence[str], value: str, whis: float = 1.5) -> DataFrame:
    """Quartiles, whiskers at the furthest values inside the fences, outlier count, n.

    Fences are q1 - whis*IQR and q3 + whis*IQR; whisker_low is the smallest
    value >= the lower fence and whisker_high the largest <= the upper fence.
    """
    base = df.where(F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys))) if keys else df
    q = quantiles(base, keys, value, {"q1": 0.25, "median": 0.5, "q3": 0.75}, count_name=None)
    iqr = F.col("q3") - F.col("q1")
    q = q.withColumn("__lf", F.col("q1") - whis * iqr).withColumn("__uf", F.col("q3") + whis * iqr)
    data = base.select(*keys, F.when(_valid(value), F.col(value).cast("double")).alias("__v"))
    joined = null_safe_join(data, q, keys) if keys else attach_row(data, q, how="inner")
    inside = (F.col("__v") >= F.col("__lf")) & (F.col("__v") <= F.col("__uf"))
    agg = joined.groupBy(*keys, "q1", "median", "q3").agg(
        F.min(F.when(F.col("__v") >= F.col("__lf"), F.col("__v"))).alias("whisker_low"),
        F.max(F.when(F.col("__v") <= F.col("__uf"), F.col("__v"))).alias("whisker_high"),
        F.count_if(F.col("__v").isNotNull() & ~inside).cast("long").alias("outliers"),
        F.count(F.lit(1)).alias("n"),
    )
    return agg.select(*keys, "q1", "median", "q3", "whisker_low", "whisker_high", "outliers", "n")


def pivot_wide(
    df: DataFrame, index: Sequence[str], column: str, value: str, labels: Mapping[str, str]
) -> DataFrame:
    """Long to wide: one row per index, one column per listed category (renamed by ``labels``)."""
    wide = df.groupBy(*index).pivot(column, list(labels)).agg(F.max(value))
    for src, dst in labels.items():
        if src in wide.columns:
            wide = wide.withColumnRenamed(src, dst)
        else:
            wide = wide.withColumn(dst, F.lit(None).cast(T.DoubleType()))
    return wide.select(*index, *labels.values())


def distinct_values(df: DataFrame, facets: Sequence[str], name: str = "facet", count: str = "postings") -> DataFrame:
    """Per facet column, its distinct non-NULL values with row counts, as long rows."""
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(f).alias(name), F.col(f).cast("string").alias("value")) for f in facets])
        ).alias("__e")
    ).select("__e.*")
    return stacked.where(F.col("value").isNotNull()).groupBy(name, "value").agg(F.count(F.lit(1)).alias(count))


def medians_of(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, str], probs: Mapping[str, float] | None = None
) -> DataFrame:
    """Exact quantiles of several columns per group from one quantile pass.

    ``measures`` maps an output prefix-free name to a column; each column is
    stacked under a tag, so one shuffle pipeline serves all of them.  With the
    default ``probs`` the output has one median column per entry of
    ``measures``; otherwise one column ``<name>_<prob name>`` per pair.
    Groups with no value of a measure get NULL for it.
    """
    probs = dict(probs or {"": 0.5})
    stacked = df.select(
        *keys,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("__m"), F.col(col).cast("double").alias("__x"))
                    for name, col in measures.items()
                ]
            )
        ).alias("__s"),
    ).select(*keys, "__s.*")
    q = quantiles(stacked, [*keys, "__m"], "__x", {f"__p{i}": p for i, p in enumerate(probs.values())},
                  count_name=None)
    outs = []
    for name in measures:
        for i, pname in enumerate(probs):
            label = name if not pname else f"{name}_{pname}"
            outs.append(F.max(F.when(F.col("__m") == name, F.col(f"__p{i}"))).alias(label))
    return q.groupBy(*keys).agg(*outs)


def membership_counts(
    df: DataFrame, value: str, members: Column, groups: DataFrame, group: str = "group"
) -> tuple[DataFrame, DataFrame]:
    """Per (group, value) weights of the member rows and of all other rows.

    ``members`` is an array column naming the groups a row belongs to (each
    counted once); ``groups`` lists the groups of interest, one per row in
    column ``group``.  Returns ``(members_w, rest_w)``, both with columns
    ``group``, ``value`` and ``w``.  The rest of a group is every other row, so
    its weights are the all-row weights minus the member weights: no row is
    paired with a group it does not belong to, and the group list is attached
    to the per-value counts as one small array, not joined row by row.
    """
    rows = df.select(F.col(value).cast("double").alias(value), F.array_distinct(members).alias("__g"))
    rows = rows.where(_valid(value))
    member_rows = rows.select(value, F.explode("__g").alias(group)).join(
        F.broadcast(groups.select(group)), group, "left_semi")
    members_w = member_rows.groupBy(group, value).agg(F.count(F.lit(1)).alias("w"))
    all_w = rows.groupBy(value).agg(F.count(F.lit(1)).alias("__all"))
    names = groups.agg(F.collect_set(group).alias("__names"))
    grid = attach_row(all_w, names, how="inner").select(value, "__all", F.explode("__names").alias(group))
    rest = null_safe_join(grid, members_w.withColumnRenamed("w", "__mw"), [group, value], "left")
    rest_w = rest.select(group, value, (F.col("__all") - F.coalesce(F.col("__mw"), F.lit(0))).alias("w"))
    return members_w, rest_w.where(F.col("w") > 0)


def members_versus_rest(
    df: DataFrame, value: str, members: Column, groups: DataFrame, group: str = "group"
) -> DataFrame:
    """Per listed group: member and other row counts and the exact median of ``value`` for each side.

    Counts are of rows with a non-NULL ``value``.  A side without rows has a
    NULL median and a count of 0.
    """
    members_w, rest_w = membership_counts(df, value, members, groups, group)

    def side(w: DataFrame, tag: str) -> DataFrame:
        q = quantiles(w, [group], value, {f"median_{tag}": 0.5}, count_name=f"n_{tag}", weight="w")
        return q

    out = groups.select(group).join(side(members_w, "members"), group, "left").join(
        side(rest_w, "rest"), group, "left")
    return out.select(
        group,
        F.coalesce(F.col("n_members"), F.lit(0)).cast("long").alias("n_members"),
        F.coalesce(F.col("n_rest"), F.lit(0)).cast("long").alias("n_rest"),
        "median_members",
        "median_rest",
    )
