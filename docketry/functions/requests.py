"""Build the keys that identify page requests. Keys contain no session token and are not escaped."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, concat_ws, date_add, lit

from docketry.functions.dates import readable_day, week_start

# For each page table, maps request parameters to their source columns.
REQUEST_FIELDS = {
    "docket_pages": {"date": "hearing_date", "room": "room"},
    "case_pages": {"casenumber": "case_number", "date": "hearing_date", "room": "room"},
    "county_pages": {"county": "county", "location": "court_location"},
    "terminal_pages": {"casenumber": "case_number"},
}


def request_key(page_table: str) -> Column:
    """The key of a request for a page of this table, such as ``date=2020-03-03&room=104``.

    A county shows the docket of the current week, and on a weekend that of the next, so its key has that Monday.
    """
    fields = REQUEST_FIELDS[page_table].items()
    pairs = [
        concat(lit(f"{key}="), col(column).cast("string")) for key, column in fields
    ]
    if page_table == "county_pages":
        monday = week_start(date_add(readable_day("scraped_on"), 2)).cast("string")
        pairs.append(concat(lit("week="), coalesce(monday, "scraped_on")))
    return concat_ws("&", *pairs).alias("request_key")
