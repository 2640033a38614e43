"""Each streaming job ends where one pass over all its input ends, however that is cut and wherever it stops."""

import shutil

import pytest

from docketry.queries import streams_sql
from docketry.sources.store import Snapshot
from docketry.sources.tables import read_table_stream
from docketry.streaming import actions, cases, pages
from tests.support.builders import action, case_html, case_page, record, write_table
from tests.support.failures import stopped_at_commit
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.results import (
    to_multiset,
    recorded_plans,
    run_duckdb_sql,
    collect_sorted_tuples,
)

JOBS = {
    cases.keep_case_table: (
        cases.CASES,
        streams_sql.STREAM_CASE_UPSERT,
        "case_records",
    ),
    cases.keep_monthly_totals: (
        cases.MONTHLY_TOTALS,
        streams_sql.STREAM_MONTHLY_TOTALS,
        "case_records",
    ),
    cases.keep_weekly_hearings: (
        cases.WEEKLY_HEARINGS,
        streams_sql.STREAM_WEEKLY_HEARINGS,
        "case_records",
    ),
    actions.keep_case_flags: (
        actions.CASE_FLAGS,
        streams_sql.STREAM_ACTION_FLAGS,
        "case_actions",
    ),
    actions.raise_writ_alerts: (
        actions.WRIT_ALERTS,
        streams_sql.STREAM_WRIT_ALERTS,
        "case_actions",
    ),
    pages.take_in_case_pages: (
        pages.ACCEPTED_RECORDS,
        streams_sql.STREAM_CASE_PAGE_INTAKE,
        "case_pages",
    ),
    pages.match_pages: (
        pages.PAGE_PAIRS,
        streams_sql.STREAM_DOCKET_PAGE_MATCH,
        "docket_pages",
        "case_pages",
    ),
}


@pytest.fixture
def catch_up(spark, tmp_path, store):
    def run(job) -> Snapshot:
        job(
            *[read_table_stream(spark, str(tmp_path), name) for name in JOBS[job][2:]],
            store,
        ).awaitTermination()
        return Snapshot(spark, store)

    return run


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_stops_before_and_after_a_commit_lose_nothing_and_repeat_nothing(
    tmp_path, catch_up, job
):
    result, statement, *inputs = JOBS[job]
    tables = generate_edge_case_tables(seed=4)

    def deliver(third: int) -> None:
        for name in inputs:
            write_table(tmp_path, name, tables[name][third::3])

    deliver(0)
    with stopped_at_commit(after=True):
        catch_up(job)
    deliver(1)
    with stopped_at_commit():
        catch_up(job)
    deliver(2)
    published = catch_up(job)

    expected = run_duckdb_sql(statement, tmp_path)
    assert published.increments == 3
    table = (
        cases.read_case_table(published)
        if job is cases.keep_case_table
        else published.read(result)
    )
    assert to_multiset(table.select(*expected.column_names)) == to_multiset(expected)


def test_page_intake_sets_failures_aside_and_keeps_nothing_of_other_cases(
    tmp_path, catch_up
):
    # The pages and their parties are made up for the test.
    other = case_html("MONEY", title="PRIVATE")
    broken = case_html("MONEY", actions=(), title="PRIVATE")
    write_table(
        tmp_path,
        "case_pages",
        [case_page(1), case_page(2, html=other), case_page(3, html=broken)],
    )
    published = catch_up(pages.take_in_case_pages)
    assert collect_sorted_tuples(published.read(pages.ACCEPTED_RECORDS), "page_id") == [
        (1,)
    ]
    assert collect_sorted_tuples(published.read(pages.ERRORS), "page_id", "reason") == [
        (3, "no_actions")
    ]
    assert "PRIVATE" not in str(
        [collect_sorted_tuples(published.read(name)) for name in published]
    )


def test_a_continued_case_leaves_its_old_month(tmp_path, catch_up):
    months = []
    for record_id, day in enumerate(["2020-03-03", "2020-04-07"]):
        write_table(tmp_path, "case_records", [record(record_id, hearing_date=day)])
        months.append(
            collect_sorted_tuples(
                catch_up(cases.keep_monthly_totals).read(cases.MONTHLY_TOTALS),
                "hearing_month",
            )
        )
    assert months == [[(3,)], [(4,)]]


def test_days_are_summed_by_all_tasks_before_one_totals_the_months(tmp_path, catch_up):
    days = ["2020-03-03", "2020-03-03", "2020-03-04", "2020-04-07"]
    write_table(
        tmp_path,
        "case_records",
        [record(n, f"20C{n}", hearing_date=day) for n, day in enumerate(days)],
    )
    with recorded_plans() as plans:
        published = catch_up(cases.keep_monthly_totals)
    assert collect_sorted_tuples(
        published.read(cases.MONTHLY_TOTALS), "hearing_month", "num_fed_hearings"
    ) == [(3, 3), (4, 1)]
    [plan] = [plan for plan in plans if "eviction_rate" in plan]
    assert "Coalesce" not in plan
    assert plan.index("Exchange SinglePartition") < plan.index(
        "HashAggregate(keys=[hearing_date"
    )


def test_a_late_dismissal_undoes_an_eviction_and_a_later_writ_restores_it(
    tmp_path, catch_up
):
    evicted = []
    for day, description in enumerate(
        ["Writ of Restitution", "Dismissed With Prejudice", "Writ of Restitution"], 1
    ):
        write_table(
            tmp_path, "case_actions", [action(day, "20C1", f"3/{day}/20", description)]
        )
        evicted += collect_sorted_tuples(
            catch_up(actions.keep_case_flags).read(actions.CASE_FLAGS), "evicted_flag"
        )
    assert evicted == [(True,), (False,), (True,)]


def test_a_query_with_an_interval_keeps_running_and_takes_files_one_by_one(
    spark, tmp_path, store
):
    for number in range(2):
        write_table(
            tmp_path,
            "case_actions",
            [action(number, "20C1", "3/3/20", "Writ of Restitution")],
        )
    arriving = read_table_stream(
        spark, str(tmp_path), "case_actions", files_per_increment=1
    )
    query = actions.raise_writ_alerts(arriving, store, every="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    published = Snapshot(spark, store)
    assert (published.increments, published.read(actions.WRIT_ALERTS).count()) == (2, 1)


def test_a_location_is_refused_to_another_job_and_without_its_progress(
    spark, tmp_path, store, catch_up
):
    write_table(tmp_path, "case_records", [record(1)])
    catch_up(cases.keep_monthly_totals)
    with pytest.raises(ValueError, match=cases.MONTHLY_TOTALS):
        catch_up(cases.keep_case_table)

    copy = shutil.copytree(
        store, tmp_path / "copy", ignore=shutil.ignore_patterns("_streams")
    )
    with pytest.raises(ValueError, match="is gone"):
        cases.keep_monthly_totals(
            read_table_stream(spark, str(tmp_path), "case_records"), str(copy)
        )
