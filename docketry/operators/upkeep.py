"""Case table maintenance based on volunteers' edits to the sheet."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    struct,
    trim,
    when,
)

from docketry.functions.columns import named
from docketry.functions.text import null_to_empty
from docketry.operators.derive import is_eviction, with_calendar, with_outcome_flags
from docketry.operators.headers import normalize_column_names
from docketry.operators.joins import salted_join
from docketry.operators.latest import get_latest_rows, get_latest_values
from docketry.operators.merge import (
    get_value_columns,
    reorder_columns,
    note_columns,
    with_row_id,
)
from docketry.schema import DETAIL_COLUMNS, FLAG_COLUMNS, TABLE_COLUMNS


def deduplicate_cases(stored: DataFrame) -> DataFrame:
    """Deduplicate a typed sheet to one row per eviction case, since merges never remove stored duplicates.

    Each note column concatenates the case's distinct notes in sheet order, separated by ``'; '``. Every other
    column takes its latest non-blank value, and the calendar columns and flags are recomputed. A case keeps its
    lowest ``row_id``. Cases with no hearing date are dropped.
    """
    text_columns = [
        name for name in get_value_columns(stored) if name not in FLAG_COLUMNS
    ]
    rows = stored.filter(is_eviction())
    rows = rows.withColumns(
        {name: when(trim(named(name)) != "", named(name)) for name in text_columns}
    )
    cases = get_latest_values(
        rows,
        ["case_number"],
        ["hearing_date", "num_hearings", *DETAIL_COLUMNS],
        struct("hearing_date", "scraped_on", "row_id"),
        F.min("row_id").alias("row_id"),
    )
    if note_names := note_columns(stored):
        cases = cases.join(_concat_notes(rows, note_names), "case_number", "left")
    filled = cases.withColumns(
        {name: null_to_empty(named(name)) for name in text_columns}
    )
    dated = filled.filter(isnotnull("hearing_date")).withColumn(
        "num_hearings", coalesce("num_hearings", lit(1))
    )
    return reorder_columns(with_outcome_flags(with_calendar(dated)))


def _concat_notes(df: DataFrame, note_names: list[str]) -> DataFrame:
    exploded = df.select(
        "case_number",
        "row_id",
        posexplode(array(*map(named, note_names))).alias("column", "note"),
    )
    distinct_notes = (
        exploded.dropna(subset="note")
        .groupBy("case_number", "column", "note")
        .agg(F.min("row_id").alias("row"))
    )

    def concat_column(index: int) -> Column:
        notes = collect_list(when(col("column") == index, struct("row", "note")))
        return array_join(sort_array(notes)["note"], "; ")

    return distinct_notes.groupBy("case_number").agg(
        *[concat_column(index).alias(name) for index, name in enumerate(note_names)]
    )


def with_sheet_notes(stored: DataFrame, sheet: DataFrame) -> DataFrame:
    """Update the case table with notes from a typed sheet that was exported from it, possibly several merges ago.

    A stored case that appears in the sheet gets one row per sheet row, with that row's notes and ``row_id``.
    Case values, note columns missing from the sheet, and all other cases are left unchanged.
    Dated sheet rows with no matching stored case were added manually and are inserted as is.
    """
    stored = with_row_id(normalize_column_names(stored))
    sheet_notes = sheet.select(
        "case_number",
        *[named(name) for name in sheet.columns if name not in TABLE_COLUMNS],
    )
    cases = get_latest_rows(
        stored, ["case_number"], struct("hearing_date", "row_id")
    ).drop(*sheet_notes.columns[1:])
    annotated = salted_join(sheet_notes, cases, ["case_number"], spread_by=["row_id"])
    sheet_keys = sheet.select("case_number").distinct()
    stored_only = salted_join(
        stored, sheet_keys, ["case_number"], spread_by=["row_id"], how="left_anti"
    )
    stored_keys = stored.select("case_number").distinct()
    added = salted_join(
        sheet, stored_keys, ["case_number"], spread_by=["row_id"], how="left_anti"
    )
    added = with_calendar(added.filter(isnotnull("hearing_date")))
    table = stored_only.unionByName(annotated, allowMissingColumns=True)
    return reorder_columns(table.unionByName(added, allowMissingColumns=True))
