"""Dates and courtrooms used by the predefined queries. The underlying jobs take these as arguments."""

from datetime import date

from docketry.operators.dockets import DocketRange

DOCKETS = DocketRange(date(2019, 1, 1), date(2021, 12, 31))
RUN_DATE = date(2022, 4, 1)
OUTREACH_AS_OF = date(2021, 10, 1)
SCORED_FROM = date(2021, 1, 1)
FORECAST_FROM = date(2021, 10, 4)
