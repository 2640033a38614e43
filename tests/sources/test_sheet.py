import logging
from datetime import date

from docketry.sources.sheet import SheetReport, load_sheet, read_sheet, audit_sheet
from tests.support.builders import sheet_row, table
from tests.support.results import collect_sorted_tuples


def test_invalid_cells_become_null_and_are_reported(spark, caplog):
    rows = [
        sheet_row(
            1, hearing_date="3/3/20", hearing_year="2020.0", evicted_flag=" TRUE"
        ),
        sheet_row(2, hearing_date="TBD", hearing_year="nan", evicted_flag="1 / 0"),
        sheet_row(3, "nan"),
        sheet_row(4, ""),
    ]
    sheet_df = table(spark, "stored_cases", rows)
    assert collect_sorted_tuples(
        load_sheet(sheet_df),
        "row_id",
        "hearing_date",
        "hearing_year",
        "evicted_flag",
        "hearing_month",
    ) == [
        (1, date(2020, 3, 3), 2020, True, 3),
        (2, None, None, None, 3),
    ]
    with caplog.at_level(logging.WARNING):
        report = audit_sheet(sheet_df)
    assert report == SheetReport(
        rows=4,
        dropped_rows=2,
        nan_case_numbers=1,
        unreadable_dates=1,
        unreadable_flags=1,
    )
    assert "'nan'" in caplog.text


def test_read_sheet_preserves_row_order_and_normalizes_column_names(spark, tmp_path):
    (tmp_path / "1.csv").write_bytes(
        b"Case_Number,Date,room,Phone No.\r\nB,3/3/20,007,\r\n"
    )
    (tmp_path / "2.csv").write_bytes(
        b'Case_Number,Date,room,Phone No.\nC,,104," 5,""5""\n5 "\nA,3/4/20\n'
    )
    sheet_df = read_sheet(spark, str(tmp_path))
    assert collect_sorted_tuples(
        sheet_df,
        "row_id",
        "case_number",
        "hearing_date",
        "room",
        "phone no.",
        "plaintiff",
    ) == [
        (1, "B", "3/3/20", "007", "", ""),
        (2, "C", "", "104", ' 5,"5"\n5 ', ""),
        (3, "A", "3/4/20", "", "", ""),
    ]


def test_empty_file_loads_as_empty_sheet(spark, tmp_path):
    (tmp_path / "blank.csv").write_text("")
    assert load_sheet(read_sheet(spark, str(tmp_path / "blank.csv"))).count() == 0
