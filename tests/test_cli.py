from pathlib import Path

import pytest

from docketry.cli.main import build_parser, main
from docketry.sources.store import TableStore
from tests.support.builders import (
    EVICTED_HISTORY,
    case,
    case_page,
    csv_text,
    docket_page,
    sheet_row,
    write_table,
)
from tests.support.odd_tables import write_edge_case_tables
from tests.support.results import collect_sorted_tuples


@pytest.fixture
def run(spark, capsys):
    def run_cli(command_line: str) -> str:
        main(command_line.split(), spark)
        return capsys.readouterr().out

    return run_cli


def test_daily_workflow_end_to_end(spark, run, tmp_path, store):
    (tmp_path / "sheet.csv").write_text(
        csv_text([case("A", hearing_date="2/2/20", outreach="called")])
    )
    write_table(tmp_path, "docket_pages", [docket_page(1, "A", "B")])
    write_table(tmp_path, "case_pages", [case_page(1, "A"), case_page(2, "B")])

    run(f"import-sheet --csv {tmp_path}/sheet.csv --store {store} --batch-id monday")
    output = run(
        f"daily-run --tables {tmp_path} --store {store} --first-date 2020-03-03 --last-date 2020-03-03"
    )
    assert "version 2" in output and "weekly_totals" in output
    assert "2020-03-02" in run(f"show --store {store} --table weekly_totals")
    assert len(run(f"superseded --store {store}").splitlines()) == 3

    [export_path] = Path(run(f"export-sheet --store {store}").strip()).glob("*.csv")
    assert "2020-03-02" in run(f"show --store {store} --table weekly_sheet")
    baseline_csv = export_path.read_text()
    export_path.write_text(export_path.read_text().replace("called", "called twice"))
    run(f"import-notes --csv {export_path} --store {store} --batch-id tuesday")
    assert collect_sorted_tuples(
        TableStore(spark, store).read("all_cases"),
        "case_number",
        "hearing_month",
        "outreach",
    ) == [
        ("A", 3, "called twice"),
        ("B", 3, ""),
    ]

    (tmp_path / "before.csv").write_text(baseline_csv)
    export_path.write_text(baseline_csv.replace('"B"', '"C"'))
    run(
        f"sync-sheet --handed-out {tmp_path}/before.csv --csv {export_path} --store {store} --batch-id wednesday"
    )
    assert collect_sorted_tuples(
        TableStore(spark, store).read("all_cases"), "case_number"
    ) == [("A",), ("C",)]


@pytest.mark.parametrize(
    ("command", "evicted"),
    [
        ("upload --folder", True),
        ("upload --keep-saved-flags --folder", False),
        ("backfill-store --batch-id b --backups", False),
    ],
)
def test_backup_import_can_preserve_saved_flags(
    spark, run, tmp_path, store, command, evicted
):
    (tmp_path / "sheet.csv").write_text(csv_text([case()]))
    (tmp_path / "saved.csv").write_text(
        csv_text([sheet_row(1, action_history=EVICTED_HISTORY)], without=["row_id"])
    )
    run(f"import-sheet --csv {tmp_path}/sheet.csv --store {store} --batch-id a")
    run(f"{command} {tmp_path}/saved.csv --store {store} --run-date 2022-04-01")
    assert collect_sorted_tuples(
        TableStore(spark, store).read("all_cases"), "evicted_flag"
    ) == [(evicted,)]


def test_query_writes_output_only_to_new_directory(spark, run, tmp_path):
    write_edge_case_tables(tmp_path)
    command_line = (
        f"query --name monthly_totals --tables {tmp_path} --output {tmp_path}/result"
    )
    run(command_line)
    assert spark.read.parquet(f"{tmp_path}/result").count() > 0
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        run(command_line)


@pytest.mark.parametrize(
    "command_line", ["", "daily-run --store x", "query --name unknown --tables x"]
)
def test_invalid_arguments_are_rejected_before_spark_starts(command_line):
    with pytest.raises(SystemExit):
        build_parser().parse_args(command_line.split())
