"""Select the latest non-null value of each column per group.

These operators use aggregates instead of window functions so that rows are partially aggregated before the
shuffle. A case with millions of records shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, max_by, struct, when

from docketry.functions.columns import quoted

RANKS = "_ranks"


def recency_rank(*tiebreakers: str) -> Column:
    """Build a sort key for a case's records: hearing date and scrape date (nulls last), then ``tiebreakers``."""
    hearing_date_is_null = isnull("hearing_date").alias("undated")
    scraped_on_is_null = isnull("scraped_on").alias("unscraped")
    return struct(
        hearing_date_is_null,
        "hearing_date",
        scraped_on_is_null,
        "scraped_on",
        *tiebreakers,
    )


def get_latest_values(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    rank: Column,
    *aggregates: Column,
) -> DataFrame:
    """Return one row per key, selecting the highest-ranked non-null value of each column independently."""
    value_exprs = [
        expr(f"max_by({name}, IF({name} IS NULL, NULL, _rank)) AS {name}")
        for name in map(quoted, columns)
    ]
    return df.withColumn("_rank", rank).groupBy(*keys).agg(*value_exprs, *aggregates)


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], rank: Column, *aggregates: Column
) -> DataFrame:
    """Return the highest-ranked row per key. All columns are shuffled, so prune unneeded ones first."""
    row_struct = struct(*[quoted(name) for name in df.columns if name not in keys])
    latest = df.groupBy(*keys).agg(max_by(row_struct, rank).alias("_row"), *aggregates)
    return latest.selectExpr(
        *["_row.*" if name == "_row" else quoted(name) for name in latest.columns]
    )


def with_ranks(df: DataFrame, columns: Sequence[str], rank: Column) -> DataFrame:
    """Add a ``RANKS`` struct holding the rank of each non-null value, for use by ``merge_ranked_values``."""
    ranks = struct(*[when(col(name).isNotNull(), rank).alias(name) for name in columns])
    return df.withColumn(RANKS, ranks)


def merge_ranked_values(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Select values like ``get_latest_values``, but preserve the rank of each value's source record.

    Results can therefore be merged incrementally with later rows. The merge is associative and commutative,
    so batching and arrival order do not affect the result.
    """
    columns = df.schema[RANKS].dataType.names
    ranked_values = {
        name: struct(col(RANKS)[name].alias("rank"), col(name).alias("value"))
        for name in columns
    }
    merged = (
        df.withColumns(ranked_values)
        .groupBy(*keys)
        .agg(*[F.max(name).alias(name) for name in columns], *aggregates)
    )
    ranks = struct(*[col(name)["rank"].alias(name) for name in columns])
    return merged.withColumns(
        {RANKS: ranks} | {name: col(name)["value"] for name in columns}
    )
