"""Dense numbering in a global order without a single-task window.

A window with no partition columns moves every row to one task. Here rows are
split into buckets by approximate quantiles of a numeric column that never
decreases along the order; each bucket is numbered by its own window, and the
buckets are offset by the running count of the buckets before them (one small
row per bucket, so the offsets are safe to broadcast).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.session import shuffle_partitions

# A source position is file_rank * LINE_SLOTS + line_no: line numbers are ints,
# so every line of a file fits below the next file's first position.
LINE_SLOTS = 1 << 31


def dense_number(df: DataFrame, order_cols: list[Column | str], bucket_value: Column,
                 key_name: str, start: int = 1, buckets: int | None = None,
                 key_type: str = "long", stage_input: bool = True) -> DataFrame:
    """Add `key_name`: start, start+1, ... along the total order of `order_cols`.

    `bucket_value` is a numeric expression that never decreases along the order
    (it may tie); rows are bucketed by its quantiles. Rows tied on every order
    column get distinct numbers in no defined order. The input is read three
    times (quantiles, bucket counts, numbering), so by default it is written to
    the work folder once; pass stage_input=False when it is a cheap scan.
    """
    from touchline.session import materialize

    spark = df.sparkSession
    n = buckets or shuffle_partitions(spark)
    staged = df.withColumn("__bucket_value", bucket_value.cast("double"))
    if stage_input:
        staged = materialize(staged, "numbering")
    bounds: list[float] = []
    if n > 1:
        probs = [i / n for i in range(1, n)]
        quantiles = staged.approxQuantile("__bucket_value", probs, 1.0 / (4 * n))
        bounds = sorted({q for q in quantiles if q is not None})
    if bounds:
        bound_array = F.array(*[F.lit(float(b)) for b in bounds])
        bucket = F.size(F.filter(bound_array, lambda b: b < F.col("__bucket_value")))
    else:
        bucket = F.lit(0)
    staged = staged.withColumn("__bucket", bucket).drop("__bucket_value")

    counts = staged.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "__bucket", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))

    local = F.row_number().over(Window.partitionBy("__bucket").orderBy(*order_cols))
    numbered = staged.withColumn("__local", local)
    return (numbered.join(F.broadcast(offsets), "__bucket")
            .withColumn(key_name, (F.col("__offset") + F.col("__local") + (start - 1)).cast(key_type))
            .drop("__bucket", "__offset", "__local"))


def running_sums(df: DataFrame, group_cols: list[str], order_cols: list[str],
                 values: dict[str, Column], pieces: int | None = None) -> DataFrame:
    """Add running sums of `values` within each group, along `order_cols`.

    A window per group would hold a whole group in one task, so a group with a
    large share of all rows would run alone. Instead rows are range-partitioned
    on (group, order): the range partitioner splits a large group over several
    partitions ("pieces"). Each piece sums locally; each piece's start is offset
    by the totals of the earlier pieces of its group, a window over at most one
    row per partition. The ranged rows are written to the shared work folder
    first, so piece numbers are fixed even if a task is recomputed.
    `order_cols` must order each group's rows totally.
    """
    from touchline.session import materialize

    spark = df.sparkSession
    n = pieces or shuffle_partitions(spark)
    names = list(values)
    staged = df.withColumns({f"__v{i}": c for i, c in enumerate(values.values())})
    ranged = (staged.repartitionByRange(n, *group_cols, *order_cols)
              .withColumn("__piece", F.spark_partition_id()))
    ranged = materialize(ranged, "running")

    within = (Window.partitionBy("__piece", *group_cols).orderBy(*order_cols)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.withColumns({f"__l{i}": F.sum(f"__v{i}").over(within) for i in range(len(names))})
    totals = ranged.groupBy("__piece", *group_cols).agg(
        *[F.sum(f"__v{i}").alias(f"__t{i}") for i in range(len(names))])
    earlier = Window.partitionBy(*group_cols).orderBy("__piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__piece", *group_cols, *[
        F.coalesce(F.sum(f"__t{i}").over(earlier), F.lit(0)).alias(f"__o{i}") for i in range(len(names))])
    out = local.join(offsets, ["__piece", *group_cols]).withColumns(
        {name: (F.col(f"__o{i}") + F.col(f"__l{i}")).cast("long") for i, name in enumerate(names)})
    helper = ["__piece"] + [f"__{k}{i}" for k in "vlo" for i in range(len(names))]
    return out.drop(*helper)


def competition_rank(df: DataFrame, group_cols: list[str], score_cols: list[str], name: str) -> DataFrame:
    """Add a rank within each group, best scores first, ties sharing a rank (1, 1, 3).

    Rows are first counted by score, and the ranks computed over the distinct scores and
    joined back, so a group of any size is never sorted in one task. Scores must not be null.
    """
    counts = df.groupBy(*group_cols, *score_cols).agg(F.count(F.lit(1)).alias("__n"))
    better = (Window.partitionBy(*group_cols).orderBy(*[F.desc(c) for c in score_cols])
              .rowsBetween(Window.unboundedPreceding, -1))
    ranks = counts.withColumn(name, (F.coalesce(F.sum("__n").over(better), F.lit(0)) + 1).cast("int")).drop("__n")
    return df.join(ranks, [*group_cols, *score_cols])
