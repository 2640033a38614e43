from datetime import date, datetime, timezone
from itertools import product

import pytest
from pyspark.sql.functions import struct

from docketry.functions.dates import (
    calendar_parts,
    readable_day,
    readable_time,
    week_start,
)
from tests.support import models
from tests.support.results import evaluate

ISO_DATES = "2020-02-29 2021-02-29 1900-01-01 1899-12-31 2099-12-31 2100-01-01 2020-1-05 2020-13-01 2020-00-10 20200105"
SLASH_DATES = "1/5/2020 01/05/2020 12/31/99 1/5/00 2/30/2020 0/5/20 13/1/2020 1/5/020 1/5/1899 2020/01/05 ١/٥/2020"
TIME_SUFFIXES = [
    "",
    " 00:00:00",
    " 23:59:59",
    " 24:00:00",
    " 9:05:00",
    " 09:05",
    "T09:05:00",
    "  9:05 AM",
    " 09:05:00 AM",
]
AM_PM_SUFFIXES = [
    " 12:00 AM",
    " 12:30 PM",
    " 1:07 PM",
    " 09:05 AM",
    " 0:30 AM",
    " 13:00 PM",
    " 9:60 AM",
    " 9:05 am",
]
TEXTS = [None, "", "########", "TBD", "2020-01-05\n", "\t2020-01-05", ":", "a:b PM"] + [
    pad + day + suffix + pad
    for day, suffix, pad in product(
        f"{ISO_DATES} {SLASH_DATES}".split(), TIME_SUFFIXES + AM_PM_SUFFIXES, ("", "  ")
    )
]


@pytest.mark.parametrize("zone, ansi", [("UTC", "true"), ("America/Chicago", "false")])
def test_timestamp_parsing_matches_reference_across_time_zones_and_ansi_modes(
    spark, settings, zone, ansi
):
    settings({"spark.sql.session.timeZone": zone, "spark.sql.ansi.enabled": ansi})
    assert evaluate(spark, readable_time, TEXTS) == {
        text: models.parse_timestamp(text) for text in TEXTS
    }


def test_date_parsing_is_consistent_with_timestamp_parsing(spark):
    expected = {
        text: timestamp.date() if (timestamp := models.parse_timestamp(text)) else None
        for text in TEXTS
    }
    assert evaluate(spark, readable_day, TEXTS) == expected


def test_two_digit_years_parse_as_2000s_and_12_am_as_midnight(spark):
    text = "12/31/99 12:05 AM"
    assert evaluate(spark, readable_time, [text]) == {
        text: datetime(2099, 12, 31, 0, 5, tzinfo=timezone.utc)
    }


def test_calendar_parts_use_iso_weeks_and_calendar_years(spark):
    def extract_date_parts(text):
        day = readable_day(text)
        return struct(*calendar_parts(day).values(), week_start(day))

    actual = evaluate(spark, extract_date_parts, ["2019-12-30", "2021-01-01"])
    assert tuple(actual["2019-12-30"].values()) == (2019, 12, 1, date(2019, 12, 30))
    assert tuple(actual["2021-01-01"].values()) == (2021, 1, 53, date(2020, 12, 28))
