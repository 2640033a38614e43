"""Build request payloads for an API that accepts a limited number of records per call."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    expr,
    floor,
    get,
    lit,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
)

from docketry.functions.columns import named
from docketry.operators.joins import get_shuffle_partitions
from docketry.operators.numbering import number_rows
from docketry.scratch import checkpoint

RECORDS_PER_PAYLOAD = 10


def build_payloads(
    records: DataFrame,
    fields: Sequence[str],
    order_by: Sequence[str],
    *,
    within: Sequence[str] = (),
    size: int = RECORDS_PER_PAYLOAD,
) -> DataFrame:
    """Batch the records, sorted by ``order_by``, into payloads of the form ``{"records":[{"fields":{...}},...]}``.

    Payloads never span ``within`` groups, and only the last in each group can have fewer than ``size``
    records. The result is sorted and has the ``within`` columns, a 0-based ``payload_no``, ``members`` (the
    ``order_by`` columns of its records) and ``payload``. Null fields are serialized as JSON null.

    Only the sort keys are numbered, to align partition boundaries with payload boundaries. Each record is then
    shuffled once, to its target partition. ``records`` is scanned several times.
    """
    if size < 1:
        raise ValueError("A payload must hold at least one record.")
    record_json = to_json(
        struct(struct(*map(named, fields)).alias("fields")),
        {"ignoreNullFields": "false"},
    )
    sort_key = struct(*within, *order_by).alias("place")
    serialized = records.select(
        *within,
        sort_key,
        struct(*order_by).alias("member"),
        record_json.alias("element"),
    )

    row_index = (
        row_number().over(Window.partitionBy("run", *within).orderBy("place")) - 1
    )
    numbered = _partition_by_range(serialized, within, size).withColumn(
        "payload_no", col("first_payload") + floor(row_index / size)
    )
    payload_key = [*within, "payload_no"]
    sorted_records = sort_array(collect_list(struct("member", "element"))).alias(
        "records"
    )
    grouped = (
        numbered.groupBy("run", *payload_key)
        .agg(sorted_records)
        .sortWithinPartitions(*payload_key)
    )
    payload = concat(
        lit('{"records":['), array_join(col("records.element"), ","), lit("]}")
    )
    return grouped.select(
        *payload_key, col("records.member").alias("members"), payload.alias("payload")
    )


def _partition_by_range(df: DataFrame, within: Sequence[str], size: int) -> DataFrame:
    """Range-partition the rows, adding the partition ID as ``run`` and each group's ``first_payload`` number in it."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    boundaries = checkpoint(
        _compute_range_boundaries(
            df.select(*within, "place"), within, size, num_partitions
        )
    ).scalar()
    # Binary search for the last boundary at or before the row's sort key.
    df = df.withColumn("run", lit(0))
    for bit in reversed(range((num_partitions - 1).bit_length())):
        probe_index = col("run") + (1 << bit)
        reaches_boundary = get(boundaries, probe_index)["place"] <= col("place")
        df = df.withColumn(
            "run", when(reaches_boundary, probe_index).otherwise(col("run"))
        )

    lower_bound = get(boundaries, "run")
    is_same_group = lit(True)
    for name in within:
        is_same_group &= lower_bound["place"][name] == col(name)
    first_payload = when(is_same_group, lower_bound["payload_no"]).otherwise(0)
    return df.withColumn("first_payload", first_payload).repartitionById(
        num_partitions, "run"
    )


def _compute_range_boundaries(
    sort_keys: DataFrame, within: Sequence[str], size: int, num_partitions: int
) -> DataFrame:
    """Return one sorted array with the ``place`` and ``payload_no`` of the first payload starting in each partition.

    A payload that starts partway through tied sort keys cannot be a boundary, as those rows are indistinguishable.
    """
    numbered = number_rows(sort_keys, ["place"], within=within).repartitionByRange(
        num_partitions, "place"
    )
    payload_starts = (
        numbered.groupBy("place")
        .agg((F.min("row_no") - 1).alias("before"))
        .filter(col("before") % size == 0)
    )
    boundary = struct("place", expr(f"before div {size:d}").alias("payload_no"))
    boundaries = payload_starts.groupBy(spark_partition_id()).agg(
        F.min(boundary).alias("start")
    )
    return boundaries.agg(sort_array(collect_list("start")))
