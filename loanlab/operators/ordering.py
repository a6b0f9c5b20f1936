"""Order-dependent numbering and running totals that stay distributed.

A window with an ``orderBy`` and no ``partitionBy`` sends every row to one task. These helpers
range-partition the rows on the order keys instead, number or sum within each range in
parallel, and add each range's offset from a table with one row per range (so its size is
bounded by the number of ranges, not by the data).

The range a row falls in is read once and checkpointed to the shared checkpoint folder:
range bounds are sampled from the input, so two evaluations of the same plan could draw
different bounds, and the per-range offsets must come from the same assignment as the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlab.session import checkpoint_dir


def _num_ranges(df: DataFrame, num_ranges: int | None) -> int:
    if num_ranges:
        return num_ranges
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def checkpoint_frame(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and read it back, cutting lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)



def positions(df: DataFrame, order: Sequence[Column], position_col: str = "position",
              num_ranges: int | None = None) -> DataFrame:
    """Add a 1-based ``position_col`` following ``order``, which must be a total order.

    Rows are range-partitioned on ``order``; each range is numbered by a window local to it,
    and the sizes of the earlier ranges are added.
    """
    n = _num_ranges(df, num_ranges)
    ranged = df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id())
    local = checkpoint_frame(ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    ))
    sizes = local.groupBy("_range").agg(F.max("_local").alias("_size"))
    offsets = sizes.select(
        "_range",
        F.coalesce(
            F.sum("_size").over(
                Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    # One row per range: bounded by ``n``, so broadcasting it is safe.
    return (
        local.join(F.broadcast(offsets), "_range")
        .withColumn(position_col, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_range", "_local", "_offset")
    )


def running_totals(df: DataFrame, group_cols: Sequence[str], order_col: str,
                   value_cols: Sequence[str], prefix: str = "cum_",
                   num_ranges: int | None = None) -> DataFrame:
    """Add ``<prefix><value>``: the sum of ``value`` over rows of the same group whose
    ``order_col`` is at most this row's, in ascending order.

    ``order_col`` should be unique within a group (aggregate ties first); rows that tie on it
    would otherwise see each other's values in an arbitrary order.
    """
    n = _num_ranges(df, num_ranges)
    keys = [F.col(c) for c in group_cols] + [F.col(order_col)]
    ranged = df.repartitionByRange(n, *keys).withColumn("_range", F.spark_partition_id())
    inside = (
        Window.partitionBy(*group_cols, "_range").orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = checkpoint_frame(ranged.select(
        "*", *[F.sum(v).over(inside).alias(f"_local_{v}") for v in value_cols]
    ))
    blocks = local.groupBy(*group_cols, "_range").agg(
        *[F.sum(v).alias(f"_block_{v}") for v in value_cols]
    )
    before = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = blocks.select(
        *group_cols, "_range",
        *[F.coalesce(F.sum(f"_block_{v}").over(before), F.lit(0)).alias(f"_offset_{v}")
          for v in value_cols],
    )
    # ``offsets`` has at most (groups x ranges) rows; adaptive execution broadcasts it when
    # its measured size is small and shuffles it otherwise.
    joined = local.join(offsets, [*group_cols, "_range"])
    out = joined.select(
        *[c for c in df.columns],
        *[(F.col(f"_offset_{v}") + F.col(f"_local_{v}")).alias(f"{prefix}{v}")
          for v in value_cols],
    )
    return out


def attach_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate (such as a total) to every row of ``df``.

    ``scalars`` must come from a global ``agg`` and so has exactly one row; it is broadcast
    and joined on a constant key, which keeps ``df`` partitioned as it is.
    """
    one = F.lit(1).alias("_one")
    joined = df.select("*", one).join(F.broadcast(scalars.select("*", one)), "_one")
    return joined.drop("_one")
