"""Tests for text normalization and for parsing spreadsheet cells, party lists and case numbers."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import array

from docketry.functions import case_numbers, cells, parties, text
from tests.support.results import evaluate


def tenants(defendant):
    return parties.tenant_codes(parties.split_defendant_names(defendant))


def strict(number):
    return array(*case_numbers.parse_parts_strict(number).values())


def loose(number):
    return array(*case_numbers.parse_parts_lenient(number).values())


EXAMPLES = {
    text.code: {
        "Straße é-½²_Ⅷ 一!": "STRASSEÉ½²Ⅷ一",
        " w/o ": "WO",
        ", ": "",
        None: "",
    },
    text.is_filled_in: {"é": True, "7": True, ", ": False, "✓": False, None: False},
    text.tidy: {" a \r\n\tb ": "a b", "a\xa0": "a\xa0", " \n": None, None: None},
    cells.flag: {
        " TRUE ": True,
        "False": False,
        "yes": None,
        "1": None,
        "__import__('os')": None,
    },
    cells.whole_number: {
        " 2020.0 ": 2020,
        "007": 7,
        "1234567890": None,
        "2.5": None,
        "-1": None,
        "nan": None,
    },
    cells.amount: {
        " $1,234.5 ": Decimal("1234.50"),
        "0": Decimal(0),
        "999999999999.99": Decimal("999999999999.99"),
        **dict.fromkeys(
            [
                "($85.00)",
                "$$5",
                ",$5",
                "$ 5",
                "1.234",
                "5.",
                "1234567890123",
                "N/A",
                None,
            ]
        ),
    },
    tenants: {
        "DOE, ANN| Doe Ann|ROE| ALL OTHER OCCUPANTS|": ["DOEANN", "ROE"],
        "": [],
        None: [],
    },
    strict: {
        "C202019C57": ["20", "2019", "57"],
        **dict.fromkeys(["C202019C57\n", "c112020c5"], [None] * 3),
    },
    loose: {
        "C202019C57": ["20", "2020", "57"],
        " C112020C5x": ["11", "2020", "5"],
        "C11": ["11", None, None],
    },
    case_numbers.lookup_path: {
        "C112020C57": "11/C/2020/C/57",
        "C1 2020C57": None,
        "20C57": None,
    },
}


@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_function_returns_expected_values(spark, function):
    assert evaluate(spark, function, list(EXAMPLES[function])) == EXAMPLES[function]


def test_folder_names_are_path_safe_and_unique(spark):
    names = evaluate(
        spark,
        text.folder_name,
        ["104", "Elm County", "", "..", "_x", "a/b", "é", "x" * 500],
    )
    assert (names["104"], names["Elm County"]) == ("104", "Elm County")
    assert len(set(names.values())) == len(names)
    assert all(
        name[0].isalnum() and name.isascii() and "/" not in name and len(name) <= 64
        for name in names.values()
    )
