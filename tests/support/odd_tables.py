"""Small edge-case datasets for all input tables, with frequent nulls, blanks, ties, duplicates and malformed values.

All data is synthetic and sampled from low-cardinality pools so that keys collide often. The data is skewed:
a third of the rows belong to one case.
"""

import random
from pathlib import Path

from docketry.schema import EXTRA_COLUMNS, header_name
from tests.support import builders
from tests.support.builders import EVICTED_HISTORY, FILED, DISMISSED_HISTORY

_DATES = [
    "2019-12-30",
    "12/30/19",
    "2020-03-03",
    " 3/3/2020 ",
    "2020-03-10 08:00:00",
    "2020-12-31",
    "1/1/2021",
]
_LATER_DATES = ["2021-10-01", "2021-10-06", "2022-01-03"]
_INVALID_DATES = ["", "########", "02/30/2020"]
_TIMESTAMPS = [
    "03/10/2020 9:00 AM",
    "2020-03-10 09:00:00",
    "03/10/2020 12:15 AM",
    "4/1/20 12:00 PM",
]
_SCRAPE_DATES = ["2020-03-03", "2020-03-04", "3/4/2020", "2021-02-01", "soon"]
_LANDLORDS = [
    "OAK FLATS LLC",
    "Oak Flats, L.L.C.",
    "OAK FLATS LC",
    "OAK FLATZ LLC",
    "ELM & SONS TRUST",
    "Groß 中",
    "-",
]
_TENANTS = [
    "DOE, ANN",
    " Doe, Ann ",
    "ROE, BO",
    "NÚÑEZ, EVA",
    'O"HARA, CY',
    "ALL OTHER OCCUPANTS",
    "",
    "𠮷田, 花",
]
_ACTIONS = [
    "Complaint Filed",
    "complaint filed.",
    "Return of Service",
    "Answer Filed",
    "Judgment for Possession",
    "Writ of Restitution",
    "WRIT-OF-RESTITUTION",
    "Writ of Restitution Returned",
    "Dismissed With Prejudice",
    "Dismißed without prejudice",
    "Note, see | file",
    "",
]
_HISTORIES = [
    FILED,
    EVICTED_HISTORY,
    DISMISSED_HISTORY,
    "|Writ of Restitution|, 1/1/20|Dismissed With Prejudice|",
    ",a|b|c|d,",
    "",
]
_NOTES = ["", "", " ", "called", 'said "no",\r\nthen\nyes ✓ ']
_COUNTIES = [
    ("11", "Elm", "east"),
    ("20", "Fir/Ash", "east"),
    ("12", "Yew", None),
    ("1A", "Oak", "west 1"),
]


class _RandomDataGenerator(random.Random):
    def pick(self, *values):
        return self.choice(values)

    def some(self, factory, max_count: int) -> list:
        return [factory() for _ in range(self.randint(0, max_count))]

    def holed(self, row: dict) -> dict:
        return {
            name: None if self.random() < 0.08 else value for name, value in row.items()
        }

    def or_failed(self, page: dict) -> dict:
        return (
            page | {"html": self.pick(None, "", "<p>Busy</p><!-- <table> -->")}
            if self.random() < 0.15
            else page
        )

    def day(self) -> str:
        return self.choice(_DATES * 3 + _LATER_DATES + _INVALID_DATES)

    def number(self, num_cases: int = 40) -> str:
        case_number = f"20C{self.randrange(num_cases)}"
        return (
            "20C1"
            if self.random() < 1 / 3
            else self.choice([case_number] * 12 + ["", "nan", "20c1", "20C1 "])
        )

    def state_number(self) -> str:
        case_number = (
            f"C{self.choice(_COUNTIES)[0]}20{self.pick(19, 20)}C{self.randrange(5)}"
        )
        return self.choice(
            [case_number] * 8
            + ["C112020C1"] * 4
            + ["", "c112020c1", "C992020C7", "C11 2020C"]
        )

    def case(self) -> dict:
        return builders.case(
            self.number(),
            hearing_date=self.day(),
            room=self.pick("104", "104", "170", "", "007", "a/b=c"),
            case_title=self.pick("OAK V DOE", "", " A\nB "),
            case_type=self.pick(*["FED"] * 8, "fed", "MONEY"),
            total_amount=self.pick(
                "$1,234.50", "1250", " 0 ", "9.9", "($85.00)", "N/A", "1.234"
            ),
            plaintiff=self.choice(_LANDLORDS),
            defendant="| ".join(self.some(lambda: self.choice(_TENANTS), 3)),
            plaintiff_attorney=self.pick("LEE", ""),
            defendant_attorney=self.pick("KIM, KIM", ", ", ""),
            action_history=self.choice(_HISTORIES),
            scraped_on=self.pick(*_SCRAPE_DATES, ""),
        )

    def saved_columns(self) -> dict:
        flag_values = ("True", "FALSE", " true", "false", "", "unsure")
        numeric_values = ("2020", "2020.0", "3", "10", " 1 ", "nan")
        return {
            name: self.choice(
                flag_values if name in EXTRA_COLUMNS[3:5] else numeric_values
            )
            for name in EXTRA_COLUMNS
        }

    def sheet_row(self, row_id: int) -> dict:
        notes = {
            name: self.choice(_NOTES) for name in ("outreach", "volunteer", "remarks")
        }
        return {"row_id": row_id} | self.case() | self.saved_columns() | notes

    def edited_sheet(self, sheet: list[dict]) -> list[dict]:
        rows = [
            row | dict(self.sample(list(self.sheet_row(0).items()), 2))
            for row in self.choices(sheet, k=80)
        ]
        rows += [
            self.sheet_row(0) | {"case_number": self.number(60)} for _ in range(20)
        ]
        return [
            row | {"row_id": row_id, "unit_address": self.choice(_NOTES)}
            for row_id, row in enumerate(rows)
        ]

    def party(self) -> tuple[str, str, str]:
        role = self.pick(
            "PLAINTIFF", "PLAINTIFF", "DEFENDANT", "DEFENDANT", "Defendant"
        )
        name = self.choice(_LANDLORDS if role == "PLAINTIFF" else _TENANTS)
        return role, name, self.pick("", "", "LEE", "Lee.", "KIM")

    def action(self) -> tuple[str, str, str]:
        return (
            self.pick(self.day(), *_TIMESTAMPS[:2], self.choice(_TIMESTAMPS)),
            self.choice(_ACTIONS),
            self.pick("", "Done"),
        )

    def asked(self) -> dict:
        hearing_date = self.pick(
            "2020-03-03", "3/3/2020", "2021-12-31", "2022-01-03", "TBD"
        )
        return {
            "hearing_date": hearing_date,
            "room": self.pick("104", "170", "999"),
            "scraped_on": self.choice(_SCRAPE_DATES),
        }

    def docket_page(self, page_id: int) -> dict:
        case_numbers = self.some(lambda: self.number(6), 6)
        disposition = self.pick("", "HELD", "Continued.")
        return self.or_failed(
            builders.docket_page(
                page_id, *case_numbers, disposition=disposition, **self.asked()
            )
        )

    def case_page(self, page_id: int) -> dict:
        parties = [
            *self.some(self.party, 2),
            *builders.PARTIES[self.pick(0, 0, 0, 1) :],
            ("ragged",),
        ]
        case_type = self.pick("FED", "FED", "FED", "MONEY")
        html = builders.case_html(
            case_type, parties, self.some(self.action, 5), title="A & <B>"
        )
        html = html.replace("Total:", self.pick(*["Total:"] * 6, "Type:", "Sum:"))
        return self.or_failed(
            builders.case_page(page_id, self.number(6), html=html, **self.asked())
        )

    def county_page(self, page_id: int) -> dict:
        cell_factories = {
            "Date": self.day,
            "Name": lambda: self.choice(_TENANTS),
            "Case #": self.state_number,
            "Hearing Type": lambda: self.pick(
                "FED Hearing", "\n FED  Hearing ", "fed hearing"
            ),
            "Division": lambda: self.pick("", "A", "07"),
            "Time": lambda: self.pick("", "8:30 AM"),
        }
        header = self.sample(list(cell_factories), self.pick(6, 6, 6, 5)) + self.pick(
            [], ["Name"]
        )
        rows = self.some(
            lambda: [cell_factories[name]() for name in header][
                : self.pick(9, 9, 9, 4)
            ],
            12,
        )
        metadata = {
            "county": self.pick("Elm", "Elm", "Fir/Ash", "Yew", "Nowhere"),
            "court_location": self.pick("A", "B"),
        }
        page = builders.county_page(
            page_id,
            *rows,
            header=header,
            scraped_on=self.choice(_SCRAPE_DATES),
            **metadata,
        )
        return self.or_failed(page)

    def terminal_page(self, page_id: int) -> dict:
        parties = self.some(
            lambda: (
                self.choice(_TENANTS),
                self.pick("Plaintiff", " Defendant", "Witness"),
            ),
            4,
        )
        events = self.some(
            lambda: (self.pick("Complaint", "complaint.", "Summons"), self.day()), 3
        )
        page = builders.terminal_page(page_id, self.state_number(), *parties)
        history_html = builders.html_table(
            'id="caseHistoryTable"', ("Event", "Date"), *events
        )
        return self.or_failed(page | {"html": history_html + page["html"]})

    def backup_file(self, file_index: int) -> dict:
        note_columns = self.sample(
            ["Outreach", "remarks", "unit_address", "party_disposition", "Phone No."], 2
        )
        cases = [
            self.holed(self.case())
            | self.saved_columns()
            | {name: self.pick(*_NOTES, "NA") for name in note_columns}
            for _ in range(self.randint(1, 6))
        ]
        excluded_columns = self.pick(
            (),
            (),
            EXTRA_COLUMNS,
            ("scraped_on", "num_hearings"),
            ("room", "action_history"),
        )
        text = builders.csv_text(cases, excluded_columns, self.pick("\n", "\r\n"))
        text = self.pick(
            text, text, text, text + "\n\n20C1,2020-03-03\n", text.splitlines()[0], ""
        )
        return {"file_name": f"run{file_index}.csv", "csv_text": text}

    def workbook(self, num_tabs: int) -> tuple[list[dict], list[dict]]:
        tabs, rows = [], []
        for tab_id in range(num_tabs):
            columns = [*builders.case(), "outreach", "case number", "", "room"]
            columns = self.sample(columns, self.pick(16, 16, 14, 0))
            title = self.pick(*["March"] * 5, "all_cases", "ALL CASES 2020")
            tabs.append(
                {
                    "tab_id": tab_id,
                    "tab_title": title,
                    "header_cells": list(map(header_name, columns)),
                }
            )
            for values in self.some(self.case, 8):
                cells = [
                    self.holed(values).get(column, self.choice(_NOTES))
                    for column in columns
                ]
                rows.append(
                    {
                        "row_id": len(rows),
                        "tab_id": tab_id,
                        "cells": cells[: self.pick(20, 20, 20, 9)],
                    }
                )
        return tabs, [
            *rows,
            {"row_id": len(rows), "tab_id": num_tabs, "cells": ["of no tab"]},
        ]

    def log(
        self,
        id_column: str,
        columns: tuple[str, ...],
        entry_factory,
        scrapes: list[dict],
    ) -> list[dict]:
        entries = [
            scrape | self.holed(dict(zip(columns, values)))
            for scrape in scrapes
            for values in self.some(entry_factory, 7)
        ]
        rows = [{id_column: entry_id} | entry for entry_id, entry in enumerate(entries)]
        return rows + self.sample(rows, len(rows) // 10)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate randomly ordered rows for each input table, keyed by table name."""
    generator = _RandomDataGenerator(seed)
    scrapes = [
        {"scrape_id": scrape_id, "scraped_on": generator.choice(_SCRAPE_DATES)}
        | generator.holed({"case_number": generator.number()})
        for scrape_id in range(150)
    ]
    tabs, tab_rows = generator.workbook(50)
    tables = {
        "docket_pages": [generator.docket_page(page_id) for page_id in range(60)],
        "case_pages": [generator.case_page(page_id) for page_id in range(120)],
        "case_records": [
            {"record_id": record_id, "batch_no": generator.pick(-1, 2, 10)}
            | generator.holed(generator.case())
            for record_id in range(300)
        ],
        "stored_cases": [generator.sheet_row(row_id) for row_id in range(90)],
        "backup_files": [generator.backup_file(file_index) for file_index in range(50)],
        "old_tabs": tabs,
        "old_tab_rows": tab_rows,
        "case_actions": generator.log(
            "action_id",
            ("act_date", "act_description", "act_status"),
            generator.action,
            scrapes,
        ),
        "case_parties": generator.log(
            "party_id",
            ("party_type", "party_name", "attorney_name"),
            generator.party,
            scrapes,
        ),
        "county_pages": [generator.county_page(page_id) for page_id in range(50)],
        "terminal_pages": [generator.terminal_page(page_id) for page_id in range(50)],
        "counties": [
            dict(zip(("county_code", "county", "endpoint_id"), county))
            for county in _COUNTIES
        ],
    }
    tables["edited_cases"] = generator.edited_sheet(tables["stored_cases"])
    return {name: generator.sample(rows, len(rows)) for name, rows in tables.items()}


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> None:
    """Write each table from ``generate_edge_case_tables`` as two Parquet files."""
    for name, rows in generate_edge_case_tables(seed).items():
        builders.write_table(data_dir, name, rows[::2])
        builders.write_table(data_dir, name, rows[1::2])
