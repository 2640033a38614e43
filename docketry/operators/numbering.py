"""Row numbers and running sums over a whole table, or over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from docketry.functions.columns import ColumnOrName
from docketry.operators.joins import is_broadcastable
from docketry.scratch import checkpoint


def number_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    *,
    within: Sequence[str] = (),
    weight: str | None = None
) -> DataFrame:
    """Add a 1-based ``row_no`` and a ``group_size`` for each group of the non-null ``within`` columns.

    Rows are numbered by ``order_by``, which must have no ties. If ``weight`` is given, also add that column's
    cumulative sum, ``running_weight``, and its group total, ``group_weight``.

    A window function would sort each group in a single task. Instead, the table is range-partitioned, each
    partition counts its own rows, and only the subtotals are combined. Range boundaries are sampled, so the
    partitioned data is checkpointed before it is reused.
    """
    partitioned = df.repartitionByRange(*within, *order_by).sortWithinPartitions(
        *within, *order_by
    )
    partitioned = partitioned.withColumns(
        {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
    )
    partitioned = checkpoint(partitioned)
    subtotal_key = [*within, "_range"]

    subtotals = partitioned.groupBy(*subtotal_key).agg(
        F.min("_place").alias("_first"),
        count("*").alias("_rows"),
        F.sum(weight or lit(1)).alias("_weight"),
    )
    # These windows hold at most one row per range partition.
    running_window = Window.partitionBy(*within).orderBy("_range")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = subtotals.select(
        *subtotal_key,
        (F.sum("_rows").over(running_window) - col("_rows") - col("_first") + 1).alias(
            "_shift"
        ),
        (F.sum("_weight").over(running_window) - col("_weight")).alias(
            "_weight_before"
        ),
        F.sum("_rows").over(group_window).alias("group_size"),
        F.sum("_weight").over(group_window).alias("group_weight"),
    )

    # Without groups there is one offset per partition, small enough to broadcast. Many groups may need a
    # shuffle join, but each join key covers at most one partition's rows.
    if within:
        offsets = checkpoint(offsets)
    numbered = partitioned.join(
        broadcast(offsets) if not within or is_broadcastable(offsets) else offsets,
        subtotal_key,
    )
    numbered = numbered.withColumn("row_no", col("_place") + col("_shift"))
    if weight:
        local_running_sum = F.sum(weight).over(
            Window.partitionBy(*subtotal_key).orderBy("_place")
        )
        numbered = numbered.withColumn(
            "running_weight", col("_weight_before") + local_running_sum
        )
    else:
        numbered = numbered.drop("group_weight")
    return numbered.drop("_range", "_place", "_shift", "_weight_before")
