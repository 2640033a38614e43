"""Three-way merge of the exported case sheet (the base), the volunteers' edited copy and the current stored table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    map_from_arrays,
    size,
    sort_array,
    struct,
    when,
)

from docketry.functions.case_numbers import is_case_number
from docketry.functions.columns import named
from docketry.operators.derive import with_calendar
from docketry.operators.joins import (
    prefiltered_semi_join,
    split_by_key_bitmap,
    salted_join,
)
from docketry.operators.latest import get_latest_rows
from docketry.operators.merge import reorder_columns, note_columns, with_row_id
from docketry.schema import DETAIL_COLUMNS, FLAG_COLUMNS
from docketry.scratch import checkpoint

_TYPES = (
    {"hearing_date": "date"}
    | dict.fromkeys(DETAIL_COLUMNS, "string")
    | dict.fromkeys(FLAG_COLUMNS, "boolean")
)
_COMPARED_COLUMNS = sorted(_TYPES)
_SYNC_STATUS_COLUMNS = ("_conflicts", "_in_store", "_in_sheet", "_stays")
# Sources of a column's merged value, in order of precedence.
_CANDIDATE_SOURCES = ("new_stored", "new_edited", "stored", "edited")

# A case's rows are collected in one task only if the base and edited sheets together have at most this many.
MAX_COLLECTED_ROWS = 64


def _compared_columns_as_strings() -> list[Column]:
    return [col(name).cast("string").alias(name) for name in _COMPARED_COLUMNS]


def _cells(df: DataFrame, side: str) -> DataFrame:
    cells = map_from_arrays(
        lit(_COMPARED_COLUMNS), array(*_compared_columns_as_strings())
    )
    return df.select(
        "case_number",
        "row_id",
        lit(side).alias("side"),
        explode(cells).alias("column", "value"),
    )


def _get_candidates_by_cell(
    stored: DataFrame, base: DataFrame, edited: DataFrame, passthrough: Column
) -> DataFrame:
    """Return each case's candidate values, presence flags and ``passthrough`` from its latest stored row.

    Each compared column has one candidate per entry in ``_CANDIDATE_SOURCES``. Cells are compared by
    aggregation, so a case may have any number of rows. Each cell is shuffled three times.
    """
    latest_stored = get_latest_rows(
        stored, ["case_number"], struct("hearing_date", "row_id")
    )
    cells = (
        _cells(latest_stored, "store")
        .union(_cells(base, "handed"))
        .union(_cells(edited, "sheet"))
    )
    distinct_values = cells.groupBy("case_number", "column", "value").agg(
        expr("bool_or(side = 'store') AS in_store"),
        expr("max(IF(side = 'sheet', row_id, NULL)) AS last_row"),
        expr("coalesce(value, '') <> '' AND NOT bool_or(side = 'handed') AS is_new"),
    )
    column_candidates = distinct_values.groupBy("case_number", "column").agg(
        expr("max(IF(in_store AND is_new, value, NULL)) AS new_stored"),
        expr("max_by(value, IF(is_new, last_row, NULL)) AS new_edited"),
        expr("max(IF(in_store, value, NULL)) AS stored"),
        expr("max_by(value, last_row) AS edited"),
        expr("bool_or(in_store) AS in_store"),
        expr("count(last_row) > 0 AS in_sheet"),
    )
    cases = column_candidates.groupBy("case_number").agg(
        sort_array(collect_list(struct("column", *_CANDIDATE_SOURCES))).alias(
            "choices"
        ),
        expr("bool_or(in_store) AS _in_store"),
        expr("bool_or(in_sheet) AS _in_sheet"),
    )
    return cases.join(
        latest_stored.select("case_number", passthrough.alias("kept")),
        "case_number",
        "left",
    )


def _get_candidates_by_case(
    stored: DataFrame, base: DataFrame, edited: DataFrame, passthrough: Column
) -> DataFrame:
    """Like ``_get_candidates_by_cell``, but collect each case's sheet rows in one shuffle. For small cases only."""
    string_values = struct(*_compared_columns_as_strings())
    rank = struct("hearing_date", "row_id")
    stored_rows = stored.select(
        "case_number",
        rank.alias("rank"),
        string_values.alias("store"),
        passthrough.alias("kept"),
    )
    base_rows = base.select("case_number", string_values.alias("handed"))
    edited_rows = edited.filter(isnotnull("row_id")).select(
        "case_number", struct("row_id", *_compared_columns_as_strings()).alias("sheet")
    )
    cases = get_latest_rows(
        stored_rows.unionByName(base_rows, allowMissingColumns=True).unionByName(
            edited_rows, allowMissingColumns=True
        ),
        ["case_number"],
        col("rank"),
        collect_list("handed").alias("handed_rows"),
        sort_array(collect_list("sheet"), asc=False).alias("sheet_rows"),
    )

    def build_candidates(name: str) -> Column:
        def is_new(value: Column) -> Column:
            return (value != "") & ~array_contains(
                col("handed_rows")[name], value
            ).eqNullSafe(True)

        stored_value = col("store")[name]
        edits = col("sheet_rows")[name]
        values = (
            when(is_new(stored_value), stored_value),
            get(F.filter(edits, is_new), 0),
            stored_value,
            get(edits, 0),
        )
        return struct(
            lit(name).alias("column"),
            *[value.alias(source) for value, source in zip(values, _CANDIDATE_SOURCES)],
        )

    return cases.select(
        "case_number",
        array(*map(build_candidates, _COMPARED_COLUMNS)).alias("choices"),
        isnotnull("store").alias("_in_store"),
        (size("sheet_rows") > 0).alias("_in_sheet"),
        "kept",
    )


def reconcile_cases(stored: DataFrame, base: DataFrame, edited: DataFrame) -> DataFrame:
    """Merge the three typed tables into one row per case, as input to the functions below.

    A value is new if it is non-empty and none of its case's base rows has it in that column. Each column takes
    the first non-null of: the new stored value, the last new edited value, the stored value, and the last edited
    row's value. A column is in conflict if the first two differ. A case absent from the edited sheet is retained
    only if it has a new stored value. Cases with no hearing date are never retained.

    A typical case's rows are shuffled once. Skewed cases with more than ``MAX_COLLECTED_ROWS`` sheet rows are
    compared cell by cell instead, with the same result; their rows are never collected or joined with each other.
    """
    key = ["case_number"]
    row_counts = base.select(key).union(edited.select(key)).groupBy(key).count()
    skewed_keys = checkpoint(row_counts.filter(col("count") > MAX_COLLECTED_ROWS))
    skewed_dfs, regular_dfs = zip(
        *[
            split_by_key_bitmap(df, skewed_keys, key)
            for df in (with_row_id(stored), base, edited)
        ]
    )
    passthrough = struct(
        "num_hearings",
        *[named(name) for name in note_columns(stored) if name not in edited.columns],
    )
    compared = _get_candidates_by_case(*regular_dfs, passthrough).unionByName(
        _get_candidates_by_cell(*skewed_dfs, passthrough)
    )

    candidates = {
        name: col("choices")[index] for index, name in enumerate(_COMPARED_COLUMNS)
    }
    resolved = {
        name: coalesce(
            *[candidates[name][source] for source in _CANDIDATE_SOURCES]
        ).cast(_TYPES[name])
        for name in _TYPES
    }
    has_stored_changes = exists(
        "choices", lambda candidate: candidate["new_stored"].isNotNull()
    )
    conflicts = F.filter(
        "choices", lambda candidate: candidate["new_stored"] != candidate["new_edited"]
    )
    cases = compared.select(
        "case_number",
        *[value.alias(name) for name, value in resolved.items()],
        conflicts["column"].alias("_conflicts"),
        "_in_store",
        "_in_sheet",
        (
            (col("_in_sheet") | has_stored_changes)
            & resolved["hearing_date"].isNotNull()
        ).alias("_stays"),
        "kept.*",
    )
    return with_calendar(cases).withColumn(
        "num_hearings", coalesce("num_hearings", lit(1))
    )


def build_synced_table(cases: DataFrame, edited: DataFrame) -> DataFrame:
    """Build the table of retained cases. Edited rows keep their ``row_id`` and notes; other cases get one row each."""
    retained = cases.filter("_stays")
    notes = edited.select("case_number", "row_id", *map(named, note_columns(edited)))
    annotated = salted_join(notes, retained, ["case_number"], spread_by=["row_id"])
    table = annotated.unionByName(
        retained.filter("NOT _in_sheet"), allowMissingColumns=True
    )
    return reorder_columns(table.drop(*_SYNC_STATUS_COLUMNS))


def sync_report(cases: DataFrame) -> DataFrame:
    """Report cases whose ``change`` is ``added``, ``deleted`` or ``conflict``, with any conflicting columns."""
    in_store = col("_in_store")
    is_retained = col("_stays")
    change = when(is_retained & ~in_store, "added").when(
        in_store & ~is_retained, "deleted"
    )
    change = change.when(size("_conflicts") > 0, "conflict")
    return cases.select(
        "case_number", change.alias("change"), col("_conflicts").alias("conflicts")
    ).dropna()


def get_rejected_rows(cases: DataFrame, sheet: DataFrame) -> DataFrame:
    """Return the edited rows excluded from the synced table, with their ``row_id``, ``cells`` and ``reason``."""
    rows = sheet.select(
        "row_id", "case_number", struct(*map(named, sheet.columns)).alias("cells")
    )
    retained_keys = cases.filter("_stays").select("case_number")
    rejected = salted_join(
        rows.drop("cells"),
        retained_keys,
        ["case_number"],
        spread_by=["row_id"],
        how="left_anti",
    )
    reason = when(is_case_number(), "no_date").otherwise("no_case_number")
    return prefiltered_semi_join(rows, rejected, ["row_id"]).select(
        "row_id", "case_number", reason.alias("reason"), "cells"
    )
