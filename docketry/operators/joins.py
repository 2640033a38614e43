"""Join helpers for skewed data.

Each row is salted with a hash of its ``spread_by`` columns, and the salt is added to the join key. The other
side is replicated only for the salts present for each key, so a single-row key adds no replication and a hot
key is distributed across all tasks. Salts are deterministic, so task retries produce the same rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from docketry.functions.columns import named, quoted

SALT = "_salt"

# Use several salts per partition to keep the hash partitions balanced.
_SALTS_PER_PARTITION = 4
MAX_BROADCAST_ROWS = 50_000
ROWS_PER_GRID_SIDE = 5_000
# A key bitmap holds at most 2**bits 64-bit words, regardless of key count. The bits are configurable per session.
BITMAP_SETTING = "spark.docketry.bitmapAddressBits"
_BITMAP_ADDRESS_BITS, _MOST_ADDRESS_BITS = 20, 25


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_salt(rows: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    """Add a deterministic ``SALT`` column by hashing the ``spread_by`` columns."""
    num_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    return rows.withColumn(
        SALT, pmod(xxhash64(*map(named, spread_by)), lit(num_salts)).cast("int")
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Salt ``rows`` and join them to a lookup table with unique keys. ``how`` must be ``inner`` or a left join type.

    The key and ``spread_by`` columns of ``rows`` are scanned twice. Pass ``keys_from`` to use a cheaper source
    for the second scan.
    """
    salted_keys = (
        with_salt(rows if keys_from is None else keys_from, spread_by)
        .select(*keys, SALT)
        .distinct()
    )
    return (
        with_salt(rows, spread_by)
        .join(salted_keys.join(lookup, list(keys)), [*keys, SALT], how)
        .drop(SALT)
    )


def salted_many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    spread_left: str,
    spread_right: str,
) -> DataFrame:
    """Inner-join two DataFrames whose keys may be skewed on either or both sides.

    For each key, both sides are split into buckets according to their row counts and replicated so that each
    pair of buckets joins separately. A non-skewed key has one bucket per side, so its rows are not replicated.
    """
    tagged_keys = left.select(*keys, lit(True).alias("_is_left")).union(
        right.select(*keys, lit(False))
    )
    bucket_counts = tagged_keys.groupBy(*keys).agg(
        ceil(count_if("_is_left") / ROWS_PER_GRID_SIDE).alias("_left"),
        ceil(count_if(~col("_is_left")) / ROWS_PER_GRID_SIDE).alias("_right"),
    )
    bucket_counts = bucket_counts.filter(least("_left", "_right") > 0)

    def salt_and_replicate(
        rows: DataFrame, spread_by: str, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        with_counts = salted_join(rows, bucket_counts, keys, spread_by=[spread_by])
        salted = with_counts.withColumn(salt_col, pmod(xxhash64(spread_by), salt_col))
        return salted.withColumn(
            other_salt_col, explode(sequence(lit(0), col(other_salt_col) - 1))
        )

    left = salt_and_replicate(left, spread_left, "_left", "_right")
    right = salt_and_replicate(right, spread_right, "_right", "_left")
    return left.join(right, [*keys, "_left", "_right"]).drop("_left", "_right")


def is_broadcastable(rows: DataFrame) -> bool:
    """Check whether the row count is within the broadcast limit. Assumes narrow rows of keys and numbers."""
    return rows.offset(MAX_BROADCAST_ROWS).isEmpty()


def join_lookup(
    rows: DataFrame, lookup: DataFrame, *keys: str, spread_by: Sequence[str]
) -> DataFrame:
    """Left-join a lookup table of short names, such as counties. Broadcast it if small, otherwise salt the join."""
    if is_broadcastable(lookup):
        return rows.join(broadcast(lookup), list(keys), "left")
    return salted_join(rows, lookup, keys, spread_by=spread_by, how="left")


def split_by_key_bitmap(
    rows: DataFrame, filter_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible key matches in ``filter_df`` and definite non-matches.

    The keys of ``filter_df`` are hashed into a bounded bitmap (a single-hash Bloom filter), which is broadcast.
    The false positive rate grows with the key count: by default about 1/7 at ten million keys. Each additional
    bit of ``BITMAP_SETTING`` doubles both the key capacity at that rate and the bitmap's maximum memory use.
    """
    address_bits = int(
        rows.sparkSession.conf.get(BITMAP_SETTING, str(_BITMAP_ADDRESS_BITS))
    )
    if not 1 <= address_bits <= _MOST_ADDRESS_BITS:
        raise ValueError(
            f"{BITMAP_SETTING} must be between 1 and {_MOST_ADDRESS_BITS}."
        )
    key_hash = f"xxhash64({', '.join(f'string({quoted(key)})' for key in keys)})"
    word_index = f"shiftrightunsigned({key_hash}, {64 - address_bits})"
    bit_index = f"int(pmod({key_hash}, 64))"
    bitmap = filter_df.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or(shiftleft(1L, {bit_index})) AS _bits")
    )
    is_set = expr(f"{word_index} = _word AND getbit(_bits, {bit_index}) = 1")
    return rows.join(broadcast(bitmap), is_set, "left_semi"), rows.join(
        broadcast(bitmap), is_set, "left_anti"
    )


def prefiltered_semi_join(
    rows: DataFrame, filter_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join with a bitmap prefilter so only candidate rows are shuffled. ``filter_df`` is scanned twice."""
    candidates, _ = split_by_key_bitmap(rows, filter_df, keys)
    return candidates.join(filter_df.select(*keys).distinct(), list(keys), "left_semi")


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column, spread_by: Sequence[str]
) -> DataFrame:
    """Add group aggregates to each row, like a window function but without shuffling a whole group to one task.

    Rows with a null key are dropped.
    """
    rows = with_salt(rows, spread_by)
    groups = rows.groupBy(*keys).agg(*aggregates, collect_set(SALT).alias(SALT))
    return rows.join(groups.withColumn(SALT, explode(SALT)), [*keys, SALT]).drop(SALT)
