"""Global row positions without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here rows are range-partitioned on the sort key (Spark samples the key to
pick balanced bounds), sorted inside each partition, and numbered with
``monotonically_increasing_id``, whose upper bits are the partition index and
lower 33 bits the row's place in that partition.  A small table of partition
sizes -- one row per partition, so its size is bounded by the partition count
-- turns that into a gap-free 1-based position.

The numbered rows are written to the shared checkpoint folder before the
sizes are counted: Spark samples range bounds anew for every exchange it
plans, so sizes and rows must come from one materialised partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxpanel.session import materialize

_LOCAL_BITS = 33


def global_positions(
    df: DataFrame, order: list[Column], position: str = "position", partitions: int | None = None
) -> DataFrame:
    """Add ``position``: the 1-based place of each row in ``order``.  Rows
    that tie on the whole order get distinct, adjacent positions."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .withColumns(
            {
                "_part": F.shiftright("_row_id", _LOCAL_BITS),
                "_local": F.col("_row_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)),
            }
        )
        .drop("_row_id")
    )
    ranged = materialize(numbered, "positions")
    sizes = ranged.groupBy("_part").agg((F.max("_local") + 1).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    joined = ranged.join(F.broadcast(offsets), "_part", "inner")
    return joined.select(
        (F.col("_offset") + F.col("_local") + 1).cast("bigint").alias(position), *df.columns
    )
