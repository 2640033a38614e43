"""Queries on scraped case records and on the action and party logs."""

from pyspark.sql import DataFrame, SparkSession

from docketry.operators import derive, logs, records
from docketry.plans import exports, housekeeping
from docketry.queries.settings import RUN_DATE
from docketry.schema import CASE_COLUMNS
from docketry.scratch import new_scratch_path
from docketry.sources.tables import read_table


def derive_case_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eviction records with derived year, month, week, outcome flag and hearing count columns."""
    return derive.derive_columns(read_table(spark, data_dir, "case_records"), RUN_DATE)


def history_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode action histories into one typed row per entry, flagging malformed entries."""
    return records.explode_histories(read_table(spark, data_dir, "case_records"))


def hearings_per_case_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize records, rooms and scrape dates per case and hearing date."""
    return records.hearing_counts(read_table(spark, data_dir, "case_records"))


def dedupe_hearing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records by case, date and room, keeping the first."""
    return records.deduplicate_hearings(read_table(spark, data_dir, "case_records"))


def latest_case_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest known value of every column for each case."""
    return records.get_latest_case_values(read_table(spark, data_dir, "case_records"))


def latest_whole_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each eviction case, without filling values from older records."""
    latest = records.get_latest_records(read_table(spark, data_dir, "case_records"))
    return latest.select(*CASE_COLUMNS, "record_id", "batch_no")


def export_payload_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export eviction records as JSON payloads of up to ten records each and return the payloads."""
    published = exports.export_records(
        read_table(spark, data_dir, "case_records"), new_scratch_path(spark, "export")
    )
    return published.read(exports.PAYLOADS)


def action_outcome_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether a writ was issued and whether the eviction remained in effect for each case in the action log."""
    return logs.compute_case_outcomes(read_table(spark, data_dir, "case_actions")).drop(
        "last_action_at"
    )


def action_history_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each scrape's action rows into an action history string."""
    return logs.assemble_histories(read_table(spark, data_dir, "case_actions"))


def party_lists_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each scrape's party rows into plaintiff, defendant and attorney columns."""
    return logs.parties_by_role(read_table(spark, data_dir, "case_parties"))


def action_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all action codes with their spelling variants, to identify those the outcome flags miss."""
    return logs.summarize_action_codes(read_table(spark, data_dir, "case_actions"))


def compact_action_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates introduced by scraping, then write and return the compacted action log."""
    actions = read_table(spark, data_dir, "case_actions")
    return housekeeping.compact_action_log(
        actions, new_scratch_path(spark, "actions")
    ).read(housekeeping.COMPACT_ACTIONS)


def case_records_from_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a record for each logged case from the parties, history and outcome of its latest scrape."""
    actions = read_table(spark, data_dir, "case_actions")
    parties = read_table(spark, data_dir, "case_parties")
    return logs.build_latest_case_records(actions, parties)
