"""Parse city court docket pages, build case page requests and identify missing dockets."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    isnotnull,
    lit,
    posexplode_outer,
    struct,
    transform,
    when,
)

from docketry.functions import html
from docketry.functions.case_numbers import is_case_number
from docketry.functions.columns import once
from docketry.functions.dates import month_start, readable_day
from docketry.functions.requests import request_key
from docketry.functions.text import code, null_to_empty, unless_blank
from docketry.operators.derive import with_hearing_day
from docketry.operators.latest import get_latest_values
from docketry.schema import COURTROOMS, HEARING_KEY
from docketry.scratch import checkpoint

# The CSS class of each docket line field. The "defendant" class is used for both parties.
LINE_CLASSES = {
    "case_number": "case_no",
    "center": "center",
    "courtroom": "courtroom",
    "disposition": "disposition",
    "party_name": "defendant",
    "listed_time": "date",
}
_CASE_NUMBER_ONLY = {"case_number": LINE_CLASSES["case_number"]}


@dataclass(frozen=True)
class DocketRange:
    """The dockets covered by a run: one per room and day from ``first_date`` to ``last_date``, inclusive."""

    first_date: date
    last_date: date
    rooms: Sequence[str] = COURTROOMS

    def __post_init__(self) -> None:
        if self.last_date < self.first_date:
            raise ValueError(
                f"The last date {self.last_date} is before the first, {self.first_date}."
            )

    def covers_page(self) -> Column:
        """Return a predicate matching pages whose ``hearing_date`` and ``room`` are in this range.

        Date parsing cannot be pushed down to Parquet, so a looser string predicate is added for data skipping.
        """
        raw_date = col("hearing_date")
        in_string_range = (raw_date >= str(self.first_date)) & (
            raw_date < str(self.last_date + timedelta(days=1))
        )
        pushdown_filter = (
            in_string_range | raw_date.contains("/") | raw_date.startswith(" ")
        )
        in_date_range = readable_day(raw_date).between(self.first_date, self.last_date)
        return col("room").isin(*self.rooms) & pushdown_filter & in_date_range

    def dockets(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``hearing_date`` and ``room`` in this range."""
        days = spark.range((self.last_date - self.first_date).days + 1)
        return days.select(
            date_add(lit(self.first_date), col("id").cast("int")).alias("hearing_date"),
            explode(array_distinct(lit(list(self.rooms)))).alias("room"),
        )


def _parse_page_rows(pages: DataFrame, css_classes: Mapping[str, str]) -> DataFrame:
    """Parse each ``tr`` into its ``line_no`` and field values. A page with no ``tr`` yields one row of nulls."""
    page_columns = [name for name in pages.columns if name != "html"]
    rows = pages.select(
        *page_columns,
        posexplode_outer(html.rows(html.strip_hidden_markup("html"))).alias(
            "line_no", "row"
        ),
    )
    elements = html.first_elements_of_classes("row", list(css_classes.values()))
    return rows.select(
        *page_columns, "line_no", once(texts=transform(elements, html.text))
    ).select(
        *page_columns,
        "line_no",
        *[col("texts")[index].alias(name) for index, name in enumerate(css_classes)],
    )


def docket_lines(
    pages: DataFrame, css_classes: Mapping[str, str] = LINE_CLASSES
) -> DataFrame:
    """Return one row per listed party with page metadata, ``line_no`` and the untrimmed ``css_classes`` fields.

    Each page's first row is skipped as a header. An empty ``case_number`` indicates a vacated hearing date.
    """
    return _parse_page_rows(pages, css_classes).filter(
        (col("line_no") > 0) & col("case_number").isNotNull()
    )


def parse_listed_cases(pages: DataFrame) -> DataFrame:
    """Return docket lines with a case number from pages with a valid ``hearing_date``, parsed as a date."""
    dated_pages = with_hearing_day(pages).filter(col("hearing_date").isNotNull())
    return docket_lines(dated_pages, _CASE_NUMBER_ONLY).filter(is_case_number())


def build_case_requests(pages: DataFrame) -> DataFrame:
    """Build one case page request per case, day and room, deduplicated across parties and fetches."""
    requests = (
        parse_listed_cases(pages)
        .groupBy(*HEARING_KEY)
        .agg(count("*").alias("num_lines"))
    )
    return requests.select("*", request_key("case_pages"))


def with_latest_page_id(requests: DataFrame, case_pages: DataFrame) -> DataFrame:
    """Add ``case_page_id``, the latest page fetched for each request, including failed fetches. No HTML is read."""
    latest_page_ids = (
        with_hearing_day(case_pages)
        .groupBy(*HEARING_KEY)
        .agg(F.max("page_id").alias("case_page_id"))
    )
    return requests.join(latest_page_ids, list(HEARING_KEY), "left")


def compute_docket_coverage(pages: DataFrame, docket_range: DocketRange) -> DataFrame:
    """Return the request key, page count, listed line count and ``coverage`` status of each docket in the range."""
    rows = _parse_page_rows(
        with_hearing_day(pages.filter(docket_range.covers_page())), _CASE_NUMBER_ONLY
    )
    is_data_row = coalesce("line_no", lit(0)) > 0
    fetched_counts = rows.groupBy("hearing_date", "room").agg(
        count_if(~is_data_row).alias("num_pages"),
        count_if(is_data_row & (col("case_number") != "")).alias("num_listed"),
    )
    expected_dockets = docket_range.dockets(pages.sparkSession).select(
        "*", request_key("docket_pages")
    )
    coverage = (
        when(col("num_pages") == 0, "missing")
        .when(col("num_listed") == 0, "no_cases")
        .otherwise("listed")
    )
    return (
        expected_dockets.join(fetched_counts, ["hearing_date", "room"], "left")
        .fillna(0)
        .withColumn("coverage", coverage)
    )


def summarize_dispositions(pages: DataFrame) -> DataFrame:
    """Count listed hearings per room, month and ``disposition``, with their share of the room's monthly total.

    A hearing's disposition is the latest non-blank code across all fetches of its docket, or ``''`` if there is none.
    Vacated hearings have no case number, so they are identified by docket and listed time, and counted using
    the maximum number of occurrences in any single fetch.
    """
    css_classes = {
        name: LINE_CLASSES[name]
        for name in ("case_number", "disposition", "listed_time")
    }
    lines = docket_lines(
        with_hearing_day(pages).filter(isnotnull("hearing_date")), css_classes
    )
    lines = checkpoint(
        lines.withColumn("disposition", unless_blank(code("disposition")))
    )
    case_hearings = get_latest_values(
        lines.filter(is_case_number()),
        HEARING_KEY,
        ["disposition"],
        struct("page_id", "line_no"),
    )

    slot_keys = ["hearing_date", "room", "listed_time", "disposition"]
    vacated_per_page = (
        lines.filter(~is_case_number() & isnotnull("disposition"))
        .groupBy(*slot_keys, "page_id")
        .count()
    )
    vacated_hearings = vacated_per_page.groupBy(*slot_keys).agg(
        F.max("count").alias("count")
    )
    hearings = case_hearings.withColumn("count", lit(1)).unionByName(
        vacated_hearings, allowMissingColumns=True
    )

    month = month_start("hearing_date").alias("month_start")
    disposition = null_to_empty("disposition").alias("disposition")
    counts = hearings.groupBy("room", month, disposition).agg(
        F.sum("count").alias("num_hearings")
    )
    monthly_total = F.sum("num_hearings").over(
        Window.partitionBy("room", "month_start")
    )
    return counts.withColumn("month_share", col("num_hearings") / monthly_total)
