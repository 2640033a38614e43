"""Upsert records into the case table, keeping the latest non-null values and preserving manual notes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode_outer,
    expr,
    isnotnull,
    lit,
    max_by,
    size,
    struct,
    when,
)

from docketry.functions.case_numbers import is_case_number
from docketry.functions.columns import named, quoted
from docketry.functions.dates import calendar_parts, month_label
from docketry.functions.text import unless_blank
from docketry.operators.derive import with_calendar, with_hearing_day
from docketry.operators.headers import normalize_column_names
from docketry.operators.joins import SALT, with_salt, split_by_key_bitmap
from docketry.operators.latest import get_latest_values, recency_rank
from docketry.schema import (
    CALENDAR_COLUMNS,
    DETAIL_COLUMNS,
    FLAG_COLUMNS,
    TABLE_COLUMNS,
)
from docketry.scratch import checkpoint

# Ingestion metadata, excluded from published output.
INGEST_METADATA_COLUMNS = ("record_id", "batch_no", "page_id")

IS_NEW = "_is_new"
SOURCE = "_source"
_NON_VALUE_COLUMNS = (
    "row_id",
    "case_number",
    "hearing_date",
    *CALENDAR_COLUMNS,
    "num_hearings",
)


def get_value_columns(cases: DataFrame) -> list[str]:
    """Return the columns that a merge carries over, excluding grouping keys and derived columns."""
    return [name for name in cases.columns if name not in _NON_VALUE_COLUMNS]


def note_columns(cases: DataFrame) -> list[str]:
    """Return the manually entered note columns of a case table."""
    return [name for name in cases.columns if name not in ("row_id", *TABLE_COLUMNS)]


def reorder_columns(cases: DataFrame) -> DataFrame:
    """Order the columns as ``row_id`` (if present), case columns, extra columns, then notes."""
    leading_columns = [
        name for name in ("row_id", *TABLE_COLUMNS) if name in cases.columns
    ]
    return cases.selectExpr(
        *leading_columns,
        *[quoted(name) for name in cases.columns if name not in leading_columns],
    )


def with_row_id(stored: DataFrame) -> DataFrame:
    """Add a ``row_id`` column if it is missing. It is null for rows that did not come from a sheet."""
    return (
        stored
        if "row_id" in stored.columns
        else stored.withColumn("row_id", lit(None).cast("long"))
    )


def union_stored_and_new(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Union stored and new rows with a valid case number, flagged by ``IS_NEW``. Missing columns are null."""
    stored = with_row_id(stored).withColumn(IS_NEW, lit(False))
    new = new.withColumn(IS_NEW, lit(True))
    return stored.unionByName(new, allowMissingColumns=True).filter(is_case_number())


def get_latest_hearings(records: DataFrame, weight: Column | None = None) -> DataFrame:
    """Return each dated case's latest ``hearing_date``, with that day's row count or weight sum as ``num_hearings``."""
    daily_counts = (
        records.filter(col("hearing_date").isNotNull())
        .groupBy("case_number", "hearing_date")
        .agg((count("*") if weight is None else F.sum(weight)).alias("num_hearings"))
    )
    return daily_counts.groupBy("case_number").agg(
        F.max("hearing_date").alias("hearing_date"),
        max_by("num_hearings", "hearing_date").alias("num_hearings"),
    )


def aggregate_cases(
    records: DataFrame, columns: Sequence[str], rank: Column, *aggregates: Column
) -> DataFrame:
    """Return one row per dated case with its latest non-null ``columns``, latest hearing and calendar columns.

    The wide rows are shuffled once. Hearings are counted separately from a two-column projection. Both
    aggregates end up partitioned by case, so joining them needs no further shuffle.
    """
    latest_values = get_latest_values(
        records, ["case_number"], columns, rank, *aggregates
    )
    return with_calendar(
        latest_values.join(get_latest_hearings(records), "case_number")
    )


def _normalize_batch(batch: DataFrame, row_id: str) -> DataFrame:
    batch = (
        normalize_column_names(batch)
        .withColumn("row_id", col(row_id))
        .drop(*INGEST_METADATA_COLUMNS)
    )
    return (
        batch
        if dict(batch.dtypes)["hearing_date"] == "date"
        else with_hearing_day(batch)
    )


def find_affected_cases(
    stored: DataFrame, batch: DataFrame, row_id: str = "record_id"
) -> DataFrame:
    """Return the cases that merging the batch may change, with the ``months`` of their stored and new rows.

    A case absent from the batch is unaffected if its rows are dated, match each other, and already have the
    correct calendar columns and hearing count. This check shuffles only a hash of each row's values.
    """
    batch = _normalize_batch(batch, row_id)
    new = batch.select("case_number", "hearing_date", lit(True).alias(IS_NEW))
    rows = (
        normalize_column_names(stored)
        .withColumn(IS_NEW, lit(False))
        .unionByName(new, allowMissingColumns=True)
    )
    rows = rows.withColumns(
        {name: lit(None) for name in _NON_VALUE_COLUMNS if name not in rows.columns}
    )

    hash_columns = [
        quoted(name)
        for name in ("hearing_date", *get_value_columns(batch))
        if name in rows.columns
    ]
    row_hash = expr(
        f"xxhash64(num_hearings, {', '.join(f'{name}, {name} IS NULL' for name in hash_columns)})"
    )
    is_valid = ~col(IS_NEW) & is_case_number() & isnotnull("num_hearings")
    for name, part in calendar_parts("hearing_date").items():
        is_valid &= col(name) == part
    hashed = rows.withColumns(
        {"_values": row_hash, "_is_right": is_valid.eqNullSafe(True)}
    )
    unchanged_sql = "bool_and(_is_right) AND min(_values) = max(_values) AND max(num_hearings) = count(*) AS stays"
    cases = hashed.groupBy("case_number").agg(
        expr(unchanged_sql), collect_set(month_label("hearing_date")).alias("months")
    )
    return cases.filter(~col("stays")).drop("stays")


def merge_batch(
    stored: DataFrame,
    batch: DataFrame,
    row_id: str = "record_id",
    affected_cases: DataFrame | None = None,
) -> DataFrame:
    """Upsert a batch of flagged records into the case table. The batch's dates may still be strings.

    Column names are matched case-insensitively. A case's rows are ordered by hearing date, scrape date, stored
    before new, then ``row_id``; each batch column takes its last non-null value. Stored columns missing from the
    batch are treated as notes. Every stored row keeps its own notes, so stored duplicates are preserved. A new
    case gets one row, with null notes and a null ``row_id``. Cases with no hearing date are dropped.

    Only rows of cases from ``find_affected_cases`` are shuffled. Pass ``affected_cases`` if already computed.
    """
    if affected_cases is None:
        affected_cases = checkpoint(find_affected_cases(stored, batch, row_id))
    to_merge, unchanged = split_by_key_bitmap(
        normalize_column_names(stored), affected_cases, ["case_number"]
    )
    return reorder_columns(
        _merge_cases(to_merge, _normalize_batch(batch, row_id)).unionByName(
            unchanged, allowMissingColumns=True
        )
    )


def _merge_cases(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Aggregate each case, then join its stored notes back. The join is salted because cases can be heavily skewed."""
    note_names = [
        name for name in get_value_columns(stored) if name not in batch.columns
    ]
    combined = checkpoint(with_salt(union_stored_and_new(stored, batch), ["row_id"]))

    stored_salts = collect_set(when(~col(IS_NEW), col(SALT))).alias(SALT)
    merged = aggregate_cases(
        combined, get_value_columns(batch), recency_rank(IS_NEW, "row_id"), stored_salts
    )
    stored_notes = combined.filter(~col(IS_NEW)).select(
        "case_number", SALT, "row_id", *map(named, note_names)
    )
    merged = merged.withColumn(SALT, explode_outer(SALT)).join(
        stored_notes, ["case_number", SALT], "left"
    )
    return merged.drop(SALT)


def merge_sources(
    stored: DataFrame, sources: Sequence[DataFrame], file_order: Sequence[str]
) -> DataFrame:
    """Merge rows whose ``SOURCE`` is ``tabs`` or ``backup`` into the case table.

    Values are merged as in ``merge_batch``, with tabs ordered before the stored rows and backups after them in
    ``file_order``. A note missing from a stored row falls back to the case's last non-blank note in the other
    sources. ``SOURCE`` is taken from the case's last dated row.
    """
    rows = (
        with_row_id(stored).withColumn(SOURCE, lit("stored")).filter(is_case_number())
    )
    for source in sources:
        rows = rows.unionByName(source, allowMissingColumns=True)
    note_names = [
        name for name in note_columns(rows) if name not in (SOURCE, *file_order)
    ]
    precedence = array_position(lit(["tabs", "stored", "backup"]), col(SOURCE))
    rows = rows.withColumns(
        {name: unless_blank(named(name)) for name in note_names}
        | {"_precedence": precedence}
    )
    rows, is_stored = with_salt(rows, ["row_id"]), col(SOURCE) == "stored"

    masked_columns = {name: when(~is_stored, named(name)) for name in note_names}
    masked_columns |= {
        SOURCE: when(isnotnull("hearing_date"), col(SOURCE)),
        SALT: when(is_stored, col(SALT)),
    }
    rank = recency_rank(
        "_precedence", "row_id", *[name for name in file_order if name in rows.columns]
    )
    value_columns = [*DETAIL_COLUMNS, *FLAG_COLUMNS, *note_names, SOURCE]
    cases = aggregate_cases(
        rows.withColumns(masked_columns),
        value_columns,
        rank,
        collect_set(SALT).alias(SALT),
    )

    stored_notes = rows.filter(is_stored).select(
        "case_number", SALT, struct("row_id", *map(named, note_names)).alias("_own")
    )
    merged = cases.withColumn(SALT, explode_outer(SALT)).join(
        stored_notes, ["case_number", SALT], "left"
    )
    resolved_columns = {
        name: coalesce(col("_own")[name], named(name)) for name in note_names
    } | {"row_id": col("_own.row_id")}
    return reorder_columns(merged.withColumns(resolved_columns).drop(SALT, "_own"))


def preview_merge(
    stored: DataFrame, batch: DataFrame, row_id: str = "record_id"
) -> DataFrame:
    """Dry-run ``merge_batch``: classify each batch case as inserted, updated or unchanged, and list changed columns.

    The merged values are compared with the case's last stored row. Both are computed in a single aggregation.
    """
    value_columns = (*DETAIL_COLUMNS, *FLAG_COLUMNS)
    compared_columns = sorted(("hearing_date", *value_columns))
    cases = get_latest_values(
        union_stored_and_new(
            normalize_column_names(stored), _normalize_batch(batch, row_id)
        ),
        ["case_number"],
        value_columns,
        recency_rank(IS_NEW, "row_id"),
        F.max("hearing_date").alias("hearing_date"),
        max_by(struct(*compared_columns), when(~col(IS_NEW), col("row_id"))).alias(
            "old"
        ),
        bool_or(IS_NEW).alias("in_batch"),
    ).filter("in_batch")

    old = col("old")
    changed_columns = array_compact(
        array(
            *[
                when(old.isNotNull() & ~old[name].eqNullSafe(col(name)), name)
                for name in compared_columns
            ]
        )
    )
    change_kind = (
        when(old.isNull(), "inserted")
        .when(size("changed_columns") > 0, "updated")
        .otherwise("unchanged")
    )
    return cases.withColumn("changed_columns", changed_columns).select(
        "case_number",
        change_kind.alias("change_kind"),
        "changed_columns",
        old["hearing_date"].alias("old_hearing_date"),
        col("hearing_date").alias("new_hearing_date"),
    )
