"""Exact quantiles and ranks for groups of any size.

Spark's ``percentile`` keeps every distinct value of a group in one aggregation
buffer, and ``Window.partitionBy(group).orderBy(value)`` sends the whole group
to one task.  Both break when one group holds a large share of the rows.  The
operators here split the work instead, in the same way for every group:

1. ``value_counts`` pre-aggregates to one row per (group, value) with its
   weight ``w``; repeated values collapse map-side before any shuffle.  The
   table is stored once, so the later steps do not derive it again.
2. Edges cut the table's values into buckets of about ``bucket_rows`` rows, so
   their number grows with the table.  They are computed once and only balance
   the work; they never change a result.
3. A running sum inside each (group, bucket), plus the bucket's offset from a
   small per-bucket table, gives ``below``: the number of rows of the group
   with a smaller value.

From ``below`` and ``w`` follow exact order statistics (the value at rank ``r``
is the one with ``below <= r < below + w``) and midranks (``below + (w + 1) / 2``).
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.sources.tables import output_root

# Rows of the count table that one value bucket holds, about.
BUCKET_ROWS = 200_000

_ALL = "__all"


def _valid(value: str) -> Column:
    v = F.col(value)
    return v.isNotNull() & ~F.isnan(v.cast("double"))


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL keys match each other; keeps the left key columns."""
    if not keys:
        raise ValueError("null_safe_join needs at least one key")
    renamed = {k: f"__rk{i}" for i, k in enumerate(keys)}
    r = right.select(
        *[F.col(k).alias(renamed[k]) for k in keys],
        *[F.col(c) for c in right.columns if c not in renamed],
    )
    cond = [left[k].eqNullSafe(r[renamed[k]]) for k in keys]
    return left.join(r, cond, how).drop(*renamed.values())


def attach_row(df: DataFrame, one_row: DataFrame, how: str = "left") -> DataFrame:
    """Attach the columns of a one-row table (a global aggregate) to every row.

    The one-row side is broadcast; a constant key makes it an ordinary
    broadcast hash join.
    """
    key = "__one"
    return (
        df.withColumn(key, F.lit(0))
        .join(F.broadcast(one_row.withColumn(key, F.lit(0))), key, how)
        .drop(key)
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and return the stored copy.

    A session without ``spark.checkpoint.dir`` gets a folder below the output root.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None) or f"{output_root(spark)}/checkpoints"
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint(eager=True)


def _bucket_of(edges: Sequence[float], value: Column) -> Column:
    """Number of the ascending ``edges`` below ``value``, by binary search."""
    if not edges:
        return F.lit(0)
    table = F.array(*map(F.lit, edges))

    def step(acc: Column, _: Column) -> Column:
        lo, hi = acc["lo"], acc["hi"]
        mid = F.floor((lo + hi) / 2).cast("int")
        right = F.struct((mid + 1).alias("lo"), hi.alias("hi"))
        left = F.struct(lo.alias("lo"), mid.alias("hi"))
        return F.when(lo >= hi, acc).when(F.get(table, mid) < value, right).otherwise(left)

    steps = F.sequence(F.lit(0), F.lit(math.ceil(math.log2(len(edges) + 1))))
    return F.aggregate(steps, F.struct(F.lit(0).alias("lo"), F.lit(len(edges)).alias("hi")), step, lambda acc: acc["lo"])


def value_counts(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    extra: Mapping[str, Column] | None = None,
    weight: str | None = None,
) -> DataFrame:
    """One row per (keys, value) with weight ``w`` and optional extra aggregates.

    ``w`` counts rows, or sums the ``weight`` column when one is given (rows
    that already stand for several identical values).  NULL and NaN values
    and non-positive weights are left out.  ``value`` comes back as a double.
    """
    if weight is not None:
        df = df.where(F.col(weight) > 0)
    aggs = [F.count(F.lit(1)).alias("w") if weight is None else F.sum(weight).cast("long").alias("w")]
    aggs += [expr.alias(name) for name, expr in (extra or {}).items()]
    return df.where(_valid(value)).groupBy(*keys, F.col(value).cast("double").alias(value)).agg(*aggs)


def cumulative(vc: DataFrame, keys: Sequence[str], value: str, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Store ``vc`` and add ``below`` (rows of the group with a smaller value) and ``n`` (group rows).

    ``vc`` has one row per (keys, value) with weight ``w``.  Extra columns pass through.
    """
    stored = materialize(vc)
    buckets = math.ceil(stored.count() / bucket_rows)
    shares = [i / buckets for i in range(1, buckets)]
    edges = sorted(set(stored.approxQuantile(value, shares, 0.1 / buckets))) if shares else []
    bucketed = stored.withColumn("__bucket", _bucket_of(edges, F.col(value)))

    per_bucket = bucketed.groupBy(*keys, "__bucket").agg(F.sum("w").alias("__bw"))
    group = Window.partitionBy(*keys)
    before = group.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *keys, "__bucket", F.coalesce(F.sum("__bw").over(before), F.lit(0)).alias("__start"), F.sum("__bw").over(group).alias("n")
    )
    running = Window.partitionBy(*keys, "__bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = bucketed.withColumn("__cum", F.sum("w").over(running))
    ranked = null_safe_join(summed, offsets, [*keys, "__bucket"])
    return ranked.withColumn("below", F.col("__start") + F.col("__cum") - F.col("w")).drop("__start", "__cum", "__bucket")


def _with_all_key(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if keys:
        return df, list(keys)
    return df.withColumn(_ALL, F.lit(0)), [_ALL]


def _interpolate(pos: Column, lo: Column, hi: Column) -> Column:
    frac = pos - F.floor(pos)
    return F.when(frac == 0, lo).otherwise(lo + frac * (hi - lo))


def quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Mapping[str, float],
    bucket_rows: int = BUCKET_ROWS,
    count_name: str | None = "n",
    weight: str | None = None,
) -> DataFrame:
    """Exact quantiles per group with linear interpolation at position ``(n - 1) * p``.

    With ``weight``, each input row stands for that many copies of its value.

    Returns one row per group that has at least one non-NULL value: the keys,
    the row count ``count_name`` (omitted when ``None``) and one double column
    per entry of ``probs``.  Repeated values count once per row.  Group columns
    may have any name.
    """
    own = {key: f"__key{i}" for i, key in enumerate(keys)}
    renamed = [F.col(f"`{key}`").alias(name) for key, name in own.items()]
    weights = [F.col(f"`{weight}`").alias("__weight")] if weight else []
    base, gkeys = _with_all_key(df.select(*renamed, F.col(f"`{value}`").alias("__value"), *weights), list(own.values()))
    ranked = cumulative(
        value_counts(base, gkeys, "__value", weight="__weight" if weight else None), gkeys, "__value", bucket_rows
    )
    bounds = []
    for i, p in enumerate(probs.values()):
        position = (F.col("n") - 1) * F.lit(float(p))
        for tag, rank in (("lo", F.floor(position)), ("hi", F.ceil(position))):
            owns = (F.col("below") <= rank) & (rank < F.col("below") + F.col("w"))
            bounds.append(F.max(F.when(owns, F.col("__value"))).alias(f"__{tag}{i}"))
    found = ranked.groupBy(*gkeys).agg(F.max("n").alias("__n"), *bounds)
    return found.select(
        *[F.col(name).alias(key) for key, name in own.items()],
        *([F.col("__n").alias(count_name)] if count_name else []),
        *[
            _interpolate((F.col("__n") - 1) * F.lit(float(p)), F.col(f"__lo{i}"), F.col(f"__hi{i}")).alias(name)
            for i, (name, p) in enumerate(probs.items())
        ],
    )


def median(df: DataFrame, keys: Sequence[str], value: str, name: str = "median", **kw) -> DataFrame:
    """Exact interpolated median per group (see :func:`quantiles`)."""
    return quantiles(df, keys, value, {name: 0.5}, **kw)


def midranks(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """One row per (keys, distinct value): ``w`` ties, ``n`` group rows and ``midrank``.

    The midrank of a value with ``w`` ties and ``below`` smaller rows is
    ``below + (w + 1) / 2``, the average of the 1-based ranks it spans.
    """
    base, gkeys = _with_all_key(df.select(*keys, value), keys)
    ranked = cumulative(value_counts(base, gkeys, value), gkeys, value, bucket_rows)
    ranked = ranked.withColumn("midrank", F.col("below").cast("double") + (F.col("w").cast("double") + 1.0) / 2.0)
    return ranked if keys else ranked.drop(_ALL)


def rank_sums(
    df: DataFrame,
    keys: Sequence[str],
    group: str,
    value: str,
    bucket_rows: int = BUCKET_ROWS,
) -> tuple[DataFrame, DataFrame]:
    """Rank sums of each group within the union of groups, ties at midranks.

    Returns ``(per_group, per_key)``: per (keys, group) the size ``n_g`` and
    rank sum ``rank_sum``; per keys the total ``n`` and the tie term
    ``ties = sum(t^3 - t)`` over distinct values.  Rows with a NULL group or
    value are in no group.
    """
    base, gkeys = _with_all_key(df.select(*keys, group, value).where(F.col(group).isNotNull()), keys)
    per_value_group = materialize(value_counts(base, [*gkeys, group], value).withColumnRenamed("w", "c"))
    per_value = per_value_group.groupBy(*gkeys, value).agg(F.sum("c").alias("w"))
    ranked = cumulative(per_value, gkeys, value, bucket_rows).withColumn(
        "midrank", F.col("below").cast("double") + (F.col("w").cast("double") + 1.0) / 2.0
    )
    joined = null_safe_join(per_value_group, ranked.select(*gkeys, value, "midrank"), [*gkeys, value])
    per_group = joined.groupBy(*gkeys, group).agg(
        F.sum("c").alias("n_g"),
        F.sum(F.col("c").cast("double") * F.col("midrank")).alias("rank_sum"),
    )
    w = F.col("w").cast("double")
    per_key = ranked.groupBy(*gkeys).agg(
        F.sum("w").alias("n"),
        F.sum(w * w * w - w).alias("ties"),
    )
    if not keys:
        per_group, per_key = per_group.drop(_ALL), per_key.drop(_ALL)
    return per_group, per_key
