"""Running totals and ranks over a global order, without one-task windows.

``Window.orderBy(...)`` with no partition moves every row to a single task,
and ``Window.partitionBy(g).orderBy(...)`` does the same for a hot group. Here
Spark's range partitioning deals the rows out by the sort key (group columns
first, then order columns), and the rows are written with the number of their
range. A window inside each range and group gives totals within the range, and
the totals of earlier ranges, a table of one row per range and group, are added. A
group that holds a third of all rows simply spans several ranges.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docsync.session import new_work_dir

_AGGREGATES = {"sum": F.sum, "max": F.max}


def running_aggregates(
    df: DataFrame,
    order_by: Sequence[str],
    columns: Mapping[str, tuple[str, str]],
    group_by: Sequence[str] = (),
    ranges: int | None = None,
) -> DataFrame:
    """Add columns over the rows strictly before each row, in ``order_by`` order,
    within each ``group_by`` group. ``columns`` maps a new name to ("sum" or
    "max", column). A sum over no rows is 0, a maximum null.

    ``order_by`` must make rows unique within a group. Descending order is
    expressed by ordering on a negated column. ``ranges`` sets the number of ranges,
    which is otherwise Spark's number of shuffle partitions, fewer for small inputs."""
    spark = df.sparkSession
    group_by, order_by = list(group_by), list(order_by)
    keys = [*group_by, *order_by]
    dealt = df.repartitionByRange(*([ranges] if ranges else []), *keys)
    path = f"{new_work_dir(spark, 'running-totals')}/rows"
    dealt.withColumn("__rid", F.spark_partition_id()).write.parquet(path)
    rows = spark.read.parquet(path)

    within = Window.partitionBy("__rid", *group_by).orderBy(*order_by)
    within = within.rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*group_by).orderBy("__rid")
    earlier = earlier.rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("__rid", *group_by).agg(
        *(_AGGREGATES[agg](column).alias(f"__t_{name}") for name, (agg, column) in columns.items()))
    totals = totals.select(
        F.col("__rid").alias("__orid"),
        *(F.col(c).alias(f"__o_{c}") for c in group_by),
        *(_AGGREGATES[agg](f"__t_{name}").over(earlier).alias(f"__t_{name}")
          for name, (agg, _) in columns.items()),
    )
    same = F.col("__rid") == F.col("__orid")
    for c in group_by:
        same = same & F.col(c).eqNullSafe(F.col(f"__o_{c}"))
    local = rows.select(
        "*", *(_AGGREGATES[agg](column).over(within).alias(f"__l_{name}")
               for name, (agg, column) in columns.items()))

    def both(name: str, agg: str):
        here, before = F.col(f"__l_{name}"), F.col(f"__t_{name}")
        if agg == "max":
            return F.greatest(here, before)
        return F.coalesce(here, F.lit(0)) + F.coalesce(before, F.lit(0))

    return local.join(totals, same).select(
        *df.columns, *(both(name, agg).alias(name) for name, (agg, _) in columns.items()))


def running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    value: str,
    group_by: Sequence[str] = (),
    agg: str = "sum",
    out: str = "before",
    ranges: int | None = None,
) -> DataFrame:
    """Add column ``out``, one running aggregate; see ``running_aggregates``."""
    return running_aggregates(df, order_by, {out: (agg, value)}, group_by, ranges)


def ordinal(
    df: DataFrame, order_by: Sequence[str], group_by: Sequence[str] = (), out: str = "ordinal"
) -> DataFrame:
    """1-based position of each row in ``order_by`` order within its group.

    The rows are shuffled once: each range is sorted and written with the positions
    in it. A row's position in its group is its position among all rows less that of the
    group's first row."""
    spark = df.sparkSession
    group_by, keys = list(group_by), [*group_by, *order_by]
    path = f"{new_work_dir(spark, 'ordinals')}/rows"
    # The lowest 33 bits of the increasing number are the position in the range.
    position = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    df.repartitionByRange(*keys).sortWithinPartitions(*keys).select(
        "*", F.spark_partition_id().alias("__rid"), position.alias("__at")).write.parquet(path)
    rows = spark.read.parquet(path)
    sizes = rows.groupBy("__rid").agg(F.count("*").alias("__n"))
    earlier = Window.orderBy("__rid").rowsBetween(Window.unboundedPreceding, -1)  # a row per range
    ranges = sizes.select("__rid", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    if not group_by:
        return rows.join(ranges, "__rid").select(*df.columns, (F.col("__before") + F.col("__at") + 1).alias(out))
    # Where each group starts, for each range that holds rows of it.
    found = rows.groupBy("__rid", *group_by).agg(F.min("__at").alias("__first")).join(ranges, "__rid")
    start = F.min(F.col("__before") + F.col("__first")).over(Window.partitionBy(*group_by))
    starts = found.select(
        F.col("__rid").alias("__orid"), *(F.col(c).alias(f"__o_{c}") for c in group_by),
        (F.col("__before") - start).alias("__shift"))
    same = F.col("__rid") == F.col("__orid")
    for c in group_by:
        same = same & F.col(c).eqNullSafe(F.col(f"__o_{c}"))
    return rows.join(starts, same).select(*df.columns, (F.col("__shift") + F.col("__at") + 1).alias(out))
