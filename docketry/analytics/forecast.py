"""Forecasts of each courtroom's weekly eviction hearings, used to schedule volunteers."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    least,
    lit,
    median,
    pmod,
    sequence,
    try_divide,
    when,
)

from docketry.operators.derive import filter_eviction_hearings
from docketry.schema import COURTROOMS, HEARING_KEY
from docketry.scratch import checkpoint

_WEEKS_PER_YEAR = 52
_WEEKS_PER_CALENDAR_YEAR = 365.25 / 7
# Smooth each week's seasonal index over this many weeks on either side.
_NEIGHBOUR_WEEKS = 2
# Shrink the seasonal index towards 1 (no seasonality) with a prior weight of this many weeks.
_NEUTRAL_WEEKS = 3


def forecast_hearings(
    records: DataFrame,
    first_monday: date,
    weeks: int = 13,
    rooms: Sequence[str] = COURTROOMS,
) -> DataFrame:
    """Return forecast and actual hearing counts per room for each of the ``weeks`` starting at ``first_monday``.

    A forecast is the room's level over the last 52 weeks times the court-wide seasonal index for that week of
    the year. Both are estimated from all hearings before ``first_monday``. Every step after counting the
    hearings operates on one row per room and week.
    """
    if first_monday.weekday() != 0:
        raise ValueError(f"{first_monday} is not a Monday.")
    week_offset = floor(datediff("hearing_date", lit(first_monday)) / 7).alias("week")
    hearings = (
        filter_eviction_hearings(records.filter(col("room").isin(*rooms)))
        .select(*HEARING_KEY)
        .distinct()
    )
    actuals = checkpoint(hearings.groupBy("room", week_offset).count())
    first_week = actuals.agg(least(F.min("week"), lit(0))).first()[0]
    calendar = records.sparkSession.range(first_week, weeks, numPartitions=1).select(
        col("id").alias("week"),
        _week_of_year("id"),
        explode(array_distinct(lit(list(rooms)))).alias("room"),
    )
    counts = calendar.join(actuals, ["room", "week"], "left").fillna(0)

    seasonal = counts.join(
        _compute_seasonal_index(counts.filter(col("week") < 0)), "week_of_year", "left"
    ).fillna({"season": 1.0})
    room_window = Window.partitionBy("room")
    with_start = seasonal.withColumn(
        "opened", F.min(when(col("count") > 0, col("week"))).over(room_window)
    )
    is_recent = col("week").between(greatest("opened", lit(-_WEEKS_PER_YEAR)), -1)
    level = try_divide(
        *[
            F.sum(when(is_recent, col(name))).over(room_window)
            for name in ("count", "season")
        ]
    )
    forecasts = with_start.withColumn(
        "forecast_hearings", coalesce(level * col("season"), lit(0.0))
    )
    return forecasts.filter(col("week") >= 0).select(
        "room",
        date_add(lit(first_monday), (col("week") * 7).cast("int")).alias("week_start"),
        col("count").alias("actual_hearings"),
        "forecast_hearings",
    )


def _week_of_year(week_col: str) -> Column:
    """Map a week offset to an index shared by the weeks nearest one calendar date, avoiding the drift of modulo 52."""
    return (
        F.round(pmod(week_col, lit(_WEEKS_PER_CALENDAR_YEAR))).cast("int")
        % _WEEKS_PER_YEAR
    ).alias("week_of_year")


def _compute_seasonal_index(historical_counts: DataFrame) -> DataFrame:
    """Return the court's hearing volume per ``week_of_year``, relative to the median week of the same year.

    Medians keep outliers, such as a closure or a one-week spike, from being forecast to recur.
    """
    totals = historical_counts.groupBy("week").agg(F.sum("count").alias("total"))
    observed = totals.withColumn(
        "so_far", F.sum("total").over(Window.orderBy("week"))
    ).filter(col("so_far") > 0)
    yearly_median = median("total").over(
        Window.partitionBy(floor(col("week") / _WEEKS_PER_YEAR))
    )
    ratios = observed.withColumn("ratio", try_divide("total", yearly_median))
    neighbours = ratios.withColumn(
        "near",
        explode(
            sequence(col("week") - _NEIGHBOUR_WEEKS, col("week") + _NEIGHBOUR_WEEKS)
        ),
    )
    sample_size = count("ratio")
    seasonal_index = (sample_size * median("ratio") + _NEUTRAL_WEEKS) / (
        sample_size + _NEUTRAL_WEEKS
    )
    return neighbours.groupBy(_week_of_year("near")).agg(seasonal_index.alias("season"))
