"""Running totals within groups, computed as a distributed prefix sum.

A window partitioned by the group would send a whole group to one task, and
one group (an account, a file) can hold a large share of all rows. Instead
the rows are range partitioned on (group, order), so a large group spans many
balanced slices; each slice sums its own rows, the per-slice totals (one row
per slice and group, bounded by slice count plus group count) give every
slice its opening offset within the group, and the offsets are joined back.
A reliable checkpoint pins the slices so a lost executor cannot reshuffle
rows between them.

Where most groups are small, that moves every row several times for the sake of
a few. A caller may then ask for small groups to be kept whole: they are moved
once and summed by a window, and only rows of large groups take the long way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from razao.session import checkpoint_root, partitions_for

# Groups are counted in so many buckets, a fixed number of rows for the driver. A bucket
# with so many rows above the average holds a group too large for one task.
BUCKETS, LARGE_GROUP = 4096, 500_000


def by_group_size(df: DataFrame, cols: list[str]) -> tuple[DataFrame, DataFrame | None]:
    """The rows of small groups, with each group in one task, and the rest, if any.

    The rest are the rows of large groups and of those that share a bucket with one.
    """
    bucket = F.pmod(F.xxhash64(*cols), F.lit(BUCKETS))
    rows = dict(df.groupBy(bucket.alias("bucket")).count().collect())
    total = sum(rows.values())
    crowded = [b for b, n in rows.items() if n > total / BUCKETS + LARGE_GROUP]
    parts = partitions_for(df.sparkSession, total)
    if not crowded:
        return df.repartition(parts, *cols), None
    return df.where(~bucket.isin(crowded)).repartition(parts, *cols), df.where(bucket.isin(crowded))


def running_total(df: DataFrame, group_cols: list[str], order_cols: list[str],
                  amount: Column, out_col: str, inclusive: bool = True,
                  partitions: int | None = None, together: list[str] | None = None) -> DataFrame:
    """Add ``out_col``: the sum of ``amount`` over earlier rows of the group.

    With ``inclusive`` the row's own amount is included. Groups compare
    null-safely, so null is a group of its own. ``order_cols`` must order
    the rows of a group totally. ``together`` names some of ``group_cols``: rows
    equal in these stay in one task where they are few, so that the caller can
    group by them without moving rows again.
    """
    frame_end = Window.currentRow if inclusive else -1
    if together:
        small, large = by_group_size(df, together)
        earlier = (Window.partitionBy(*group_cols).orderBy(*order_cols)
                   .rowsBetween(Window.unboundedPreceding, frame_end))
        kind = df.select(F.sum(amount)).schema[0].dataType
        summed = small.withColumn(
            out_col, F.coalesce(F.sum(amount).over(earlier), F.lit(0).cast(kind)))
        if large is None:
            return summed
        return summed.unionByName(
            running_total(large, group_cols, order_cols, amount, out_col, inclusive, partitions)
            .withColumn(out_col, F.col(out_col).cast(kind)))
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = (df.withColumn("_amount", amount)
              .repartitionByRange(n, *group_cols, *order_cols)
              .withColumn("_slice", F.spark_partition_id())
              .checkpoint())
    within = (Window.partitionBy("_slice", *group_cols).orderBy(*order_cols)
              .rowsBetween(Window.unboundedPreceding, frame_end))
    local = sliced.withColumn("_local", F.sum("_amount").over(within))
    totals = sliced.groupBy("_slice", *group_cols).agg(F.sum("_amount").alias("_slice_total"))
    before = (Window.partitionBy(*group_cols).orderBy("_slice")
              .rowsBetween(Window.unboundedPreceding, -1))
    renamed = {c: f"_o_{c}" for c in group_cols}
    offsets = totals.select(
        F.col("_slice").alias("_o_slice"),
        *[F.col(c).alias(renamed[c]) for c in group_cols],
        F.sum("_slice_total").over(before).alias("_offset"))
    cond = local["_slice"] == offsets["_o_slice"]
    for c in group_cols:
        cond = cond & local[c].eqNullSafe(offsets[renamed[c]])
    joined = local.join(offsets, cond, "inner")
    zero = F.lit(0).cast(sliced.schema["_amount"].dataType)
    total = F.coalesce(F.col("_offset"), zero) + F.coalesce(F.col("_local"), zero)
    return joined.withColumn(out_col, total).drop(
        "_amount", "_slice", "_local", "_o_slice", "_offset", *renamed.values())
