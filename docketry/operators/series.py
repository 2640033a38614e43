"""Daily and weekly time series. Parseable dates span two centuries, so a series fits in a single task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    when,
)


def fill_gaps(counts: DataFrame, date_column: str, step_days: int = 1) -> DataFrame:
    """Zero-fill missing dates at ``step_days`` intervals between the first and last dates in ``counts``."""
    next_date = lead(date_column).over(Window.orderBy(date_column))
    spans = counts.withColumn(
        "_span", coalesce(datediff(next_date, date_column) - 1, lit(0))
    )
    exploded = spans.withColumn(
        "_offset", explode(sequence(lit(0), "_span", lit(step_days)))
    )
    is_original = col("_offset") == 0
    values = [
        when(is_original, col(name)).otherwise(0).alias(name)
        for name in counts.columns
        if name != date_column
    ]
    return exploded.select(date_add(date_column, "_offset").alias(date_column), *values)
