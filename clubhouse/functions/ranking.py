"""Consecutive positions over a global order without a single-partition window.

Rows are range-partitioned on the order keys and sorted inside each
partition; each row's place inside its partition plus the row count of all
earlier partitions gives its position. Only one small row per partition
travels to build the offsets, so the numbering scales with the cluster, and
it does not depend on how the input was split into files or partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clubhouse.session import materialize

_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


def global_positions(df: DataFrame, order: list[Column | str], name: str = "position",
                     start: Column | int = 0, partitions: int | None = None) -> DataFrame:
    """Add ``name`` = start + 1, start + 2, ... following ``order``, which must be a
    total order (end it with a unique key). ``start`` may be a literal or a
    column of a one-row DataFrame folded in as a literal."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    # Materialised once: the partition sizes and the rows they are joined back
    # to must come from the same range bounds, and the bounds come from a
    # sample that two separate evaluations could draw differently.
    tagged = materialize(ranged.withColumn("_mid", F.monotonically_increasing_id()))
    tagged = (tagged.withColumn("_pid", F.shiftright("_mid", _SHIFT))
              .withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid"), _SHIFT)))
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    start_col = F.lit(start) if isinstance(start, int) else start
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (start_col + F.col("_off") + F.col("_local") + 1).cast("bigint"))
            .drop("_mid", "_pid", "_local", "_off"))


def grouped_positions(df: DataFrame, group: str, order: list[Column | str], name: str = "position",
                      partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, 3, ... within each ``group`` value following
    ``order`` (a total order within the group), without putting a group in
    one task: rows are range-partitioned on (group, order), so a very large
    group spreads over several partitions; each row's place in its partition
    plus the group's row count in earlier partitions gives its position.
    The counts table holds one row per (partition, group) present. The
    numbered rows are materialised once, so the counts and the rows they are
    joined back to see the same numbering."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(group)] + [F.col(c) if isinstance(c, str) else c for c in order]
    ranked = materialize(df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
                         .withColumn("_mid", F.monotonically_increasing_id())
                         .withColumn("_pid", F.shiftright("_mid", _SHIFT)))
    firsts = ranked.groupBy("_pid", group).agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = firsts.select("_pid", group, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    offsets = offsets.withColumnRenamed("_pid", "_opid").withColumnRenamed(group, "_ogroup")
    joined = ranked.join(offsets, (F.col("_pid") == F.col("_opid")) & F.col(group).eqNullSafe(F.col("_ogroup")))
    return (joined.withColumn(name, (F.col("_off") + F.col("_mid") - F.col("_first") + 1).cast("bigint"))
            .drop("_mid", "_pid", "_first", "_off", "_opid", "_ogroup"))


def latest_before(df: DataFrame, group: str, order: str, values: dict[str, Column], partitions: int | None = None) -> DataFrame:
    """Add to each row, for every entry of ``values``, the latest value that is not null
    on an earlier row of its ``group`` by ``order`` (unique in a group). Null if none.

    Rows are range-partitioned on (group, order), so a very large group spreads
    over several partitions; what earlier partitions know of a group comes from
    one small row for each partition and group."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = materialize(df.withColumns({f"_v_{name}": value for name, value in values.items()})
                       .repartitionByRange(n, group, order).withColumn("_pid", F.spark_partition_id()))
    found = rows.groupBy("_pid", group).agg(*[F.max(F.when(F.col(f"_v_{name}").isNotNull(), F.struct(order, f"_v_{name}"))).alias(f"_c_{name}")
                                              for name in values])
    earlier = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.select(F.col("_pid").alias("_cpid"), F.col(group).alias("_cgroup"),
                           *[F.last(F.col(f"_c_{name}.`_v_{name}`"), ignorenulls=True).over(earlier).alias(f"_c_{name}") for name in values])
    own = Window.partitionBy("_pid", group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    joined = rows.join(carried, (F.col("_pid") == F.col("_cpid")) & F.col(group).eqNullSafe(F.col("_cgroup")))
    return joined.select(*df.columns, *[F.coalesce(F.last(f"_v_{name}", ignorenulls=True).over(own), F.col(f"_c_{name}")).alias(name) for name in values])
