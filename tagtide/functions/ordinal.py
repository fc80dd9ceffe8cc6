"""Exact row positions inside groups without a one-task window.

``row_number()`` over a large (or unpartitioned) window sorts a whole group in one task. Here the
rows are range-partitioned on (group, order) so that even a group holding a third of the table is
spread over many tasks; each task numbers its sorted rows, and a small table of per-(partition,
group) counts turns local numbers into global ones. The numbered rows are checkpointed first so
the numbers stay fixed if a task is recomputed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.session import materialize


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def position_within(df: DataFrame, group_cols: list[str], order_cols: list[Column | str], out: str = "pos",
                    num_partitions: int | None = None) -> DataFrame:
    """Add ``out``: 0-based position of each row inside its group under ``order_cols``.

    Rows equal in every order column get distinct, arbitrary positions.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    keys = [F.col(c) for c in group_cols] + order
    numbered = (df.repartitionByRange(parts, *keys)
                .sortWithinPartitions(*keys)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_mid", F.monotonically_increasing_id()))
    numbered = materialize(numbered)
    stats = numbered.groupBy("_pid", *group_cols).agg(F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_first"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_off", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    s = stats.alias("s")
    n = numbered.alias("n")
    joined = n.join(s, _null_safe_on(n, s, ["_pid", *group_cols]), "inner")
    result = joined.select(*[n[c] for c in df.columns],
                           (F.col("s._off") + F.col("n._mid") - F.col("s._first")).cast("bigint").alias(out))
    return result


# Largest n drawn with a top-n plan: its final task keeps n rows in memory. Beyond it the draw
# numbers the hash order with the distributed ordinal and keeps positions below n.
TOP_N_LIMIT = 100_000


def smallest(df: DataFrame, n: int, order: list[Column | str], group: list[str] | None = None) -> DataFrame:
    """The n rows of ``df`` (of each group, when ``group`` is given) first in ``order``.

    Up to ``TOP_N_LIMIT`` rows this is a top-n plan (``TakeOrderedAndProject``, or a partial
    ``WindowGroupLimit`` per group); beyond, rows are numbered with the distributed ordinal so no
    task holds n rows.
    """
    group = list(group or [])
    if n <= TOP_N_LIMIT:
        if not group:
            return df.orderBy(*order).limit(n)
        w = Window.partitionBy(*group).orderBy(*order)
        return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= F.lit(n)).drop("_rn")
    ranked = position_within(df, group, order, out="_rn")
    return ranked.filter(F.col("_rn") < F.lit(n)).drop("_rn")
