"""Check that skew-aware joins match plain joins and distribute a hot key holding half of all rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from docketry.operators import joins
from tests.support.results import to_multiset, get_physical_plan

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def rows(spark):
    key = when(col("id") % 2 == 0, 0).when(col("id") % 101 != 0, col("id") % 500)
    return spark.range(4000).withColumn("key", key)


@pytest.fixture
def lookup(spark):
    return spark.range(0, 600, 3).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )


def largest_partition_fraction(df) -> float:
    sizes = [
        row["count"]
        for row in df.filter("key = 0").groupBy(spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join(rows, lookup, how):
    joined = joins.salted_join(rows, lookup, ["key"], spread_by=["id"], how=how)
    assert to_multiset(joined) == to_multiset(rows.join(lookup, "key", how))
    assert largest_partition_fraction(joined) < 0.6


def test_with_group_aggregates(rows):
    aggregated = joins.with_group_aggregates(
        rows, ["key"], F.sum("id").alias("total"), spread_by=["id"]
    )
    windowed = rows.dropna().select(
        "key", "id", F.sum("id").over(Window.partitionBy("key")).alias("total")
    )
    assert to_multiset(aggregated) == to_multiset(windowed)
    assert largest_partition_fraction(aggregated) < 0.6


def test_salted_many_to_many_join(rows, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_GRID_SIDE", 10)
    left = rows.filter("id < 120")
    right = rows.filter("id between 40 and 130").withColumnRenamed("id", "other")
    joined = joins.salted_many_to_many_join(
        left, right, ["key"], spread_left="id", spread_right="other"
    )
    assert to_multiset(joined) == to_multiset(left.join(right, "key"))
    assert largest_partition_fraction(joined) < 0.6


@pytest.mark.parametrize("address_bits", [1, 20])
def test_prefiltered_semi_join_is_exact_despite_bitmap_collisions(
    rows, lookup, monkeypatch, address_bits
):
    monkeypatch.setattr(joins, "_BITMAP_ADDRESS_BITS", address_bits)
    lookup_keys = lookup.union(lookup).withColumn("key", col("key").cast("int"))
    assert to_multiset(
        joins.prefiltered_semi_join(rows, lookup_keys, ["key"])
    ) == to_multiset(rows.join(lookup, "key", "left_semi"))


def test_bitmap_size_is_configurable_per_session_within_bounds(spark, settings):
    def count_candidates(address_bits: int) -> int:
        settings({joins.BITMAP_SETTING: str(address_bits)})
        return joins.split_by_key_bitmap(
            spark.range(20_000), spark.range(2000), ["id"]
        )[0].count()

    assert count_candidates(1) == 20_000
    assert 2000 <= count_candidates(25) < 2005
    with pytest.raises(ValueError, match="between 1 and 25"):
        count_candidates(26)


@pytest.mark.parametrize("limit, is_broadcast", [(200, True), (199, False)])
def test_lookup_is_broadcast_only_within_row_limit(
    rows, lookup, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    joined = joins.join_lookup(rows, lookup, "key", spread_by=["id"])
    assert ("BroadcastExchange" in get_physical_plan(joined)) == is_broadcast
    assert to_multiset(joined) == to_multiset(rows.join(lookup, "key", "left"))
