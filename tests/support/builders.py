"""Row builders for the input tables. All names, numbers and pages are synthetic test data."""

import csv
import io
from collections.abc import Sequence
from html import escape
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from docketry.schema import CASE_COLUMNS, INPUT_SCHEMAS, header_name

DAY = "2020-03-03"
FILED = "02/20/2020|Complaint Filed|Complete"
EVICTED_HISTORY = f"{FILED}, 03/10/2020 9:00 AM|Writ of Restitution|Complete"
DISMISSED_HISTORY = f"{EVICTED_HISTORY}, 03/12/2020|Dismissed With Prejudice|"

PARTIES = (("PLAINTIFF", "OAK FLATS LLC", "LEE"), ("DEFENDANT", "DOE, ANN", ""))
ACTIONS = (("02/20/2020", "Complaint Filed", "Complete"),)
COUNTY_HEADER = ("Date", "Name", "Case #", "Hearing Type")

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "array<string>": pa.list_(pa.string()),
}


def _to_arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    columns = [column.split() for column in INPUT_SCHEMAS[table_name].split(", ")]
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns]),
    )


def table(spark: SparkSession, table_name: str, rows: Sequence[dict]) -> DataFrame:
    """Create a two-partition DataFrame from the rows, using the named input table's schema."""
    return spark.createDataFrame(_to_arrow_table(table_name, rows)).repartition(2)


def write_table(data_dir: Path, table_name: str, rows: Sequence[dict]) -> None:
    """Append the rows to an input table as a new Parquet file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
    )


def case(case_number: str | None = "20C1", **values) -> dict:
    """Build a row with defaults for the twelve case columns, overridden by ``values``."""
    defaults = (
        case_number,
        DAY,
        "104",
        "OAK V DOE",
        "FED",
        "$900.00",
        "OAK FLATS LLC",
        "DOE, ANN",
        "LEE",
        "",
        FILED,
        DAY,
    )
    return dict(zip(CASE_COLUMNS, defaults)) | values


def record(record_id: int, case_number: str | None = "20C1", **values) -> dict:
    return {"record_id": record_id, "batch_no": 1} | case(case_number, **values)


def sheet_row(row_id: int, case_number: str = "20C1", **values) -> dict:
    hearing_defaults = {
        "hearing_year": "2020",
        "hearing_month": "3",
        "hearing_week": "10",
        "num_hearings": "1",
    }
    flags_and_notes = {
        "writ_of_restitution": "False",
        "evicted_flag": "False",
        "outreach": "",
        "volunteer": "",
        "remarks": "",
    }
    return (
        {"row_id": row_id}
        | hearing_defaults
        | flags_and_notes
        | case(case_number, **values)
    )


def action(
    action_id: int,
    case_number: str | None,
    act_date: str | None,
    description: str | None,
    **values,
) -> dict:
    fields = {
        "case_number": case_number,
        "act_date": act_date,
        "act_description": description,
        "act_status": "",
    }
    return {"action_id": action_id, "scrape_id": 1, "scraped_on": DAY} | fields | values


def html_table(attribute: str, *rows: Sequence[str]) -> str:
    html_rows = [
        "<tr>"
        + "".join(f"<td>{escape(cell, quote=False)}</td>" for cell in row)
        + "</tr>\n"
        for row in rows
    ]
    return f"<table {attribute}>\n{''.join(html_rows)}</table>\n"


def case_html(
    case_type: str = "FED", parties=PARTIES, actions=ACTIONS, title: str = "OAK V DOE"
) -> str:
    status_table = html_table(
        'class="status"',
        ("Case Title:", title),
        ("Type:", case_type, "Total:", "$900.00"),
    )
    party_tables = [
        html_table('class="party"', ("Party Type", "Name", "Attorney Name"), party)
        for party in parties
    ]
    return (
        status_table
        + "".join(party_tables)
        + html_table(
            "class='big actions'", ("Act Date", "Description", "Status"), *actions
        )
    )


def case_page(page_id: int, case_number: str = "20C1", **values) -> dict:
    metadata = {
        "page_id": page_id,
        "case_number": case_number,
        "hearing_date": DAY,
        "room": "104",
        "scraped_on": DAY,
    }
    return metadata | {"html": case_html()} | values


def docket_page(
    page_id: int, *case_numbers: str, disposition: str = "", **values
) -> dict:
    disposition_cell = f'<td><span class="disposition">{disposition}</span></td>'
    html_rows = [
        f'<tr><td class="case_no"><a href="#">{number}</a></td>{disposition_cell}</tr>'
        for number in case_numbers
    ]
    metadata = {
        "page_id": page_id,
        "hearing_date": DAY,
        "room": "104",
        "scraped_on": DAY,
    }
    return metadata | {"html": f"<table><tr></tr>{''.join(html_rows)}</table>"} | values


def county_page(
    page_id: int, *rows: Sequence[str], header: Sequence[str] = COUNTY_HEADER, **values
) -> dict:
    metadata = {
        "page_id": page_id,
        "county": "Elm",
        "court_location": "Elm Hall",
        "scraped_on": DAY,
    }
    return metadata | {"html": html_table('id="dockettable"', header, *rows)} | values


def terminal_page(
    page_id: int, case_number: str, *parties: Sequence[str], **values
) -> dict:
    html = html_table('id="partyTable"', ("Party Name", "Party Type"), *parties)
    return {
        "page_id": page_id,
        "case_number": case_number,
        "scraped_on": DAY,
        "html": html,
    } | values


def csv_text(
    cases: Sequence[dict], without: Sequence[str] = (), line_terminator: str = "\n"
) -> str:
    """Serialize cases as a backup CSV, taking the header from the first case's columns."""
    columns = [column for column in cases[0] if column not in without]
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_terminator)
    writer.writerows(
        [
            map(header_name, columns),
            *([row.get(column) for column in columns] for row in cases),
        ]
    )
    return buffer.getvalue()
