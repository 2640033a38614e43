"""Tables maintained from a stream of court actions. Per-case state is kept in Spark's state store."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from docketry.functions.history import WRIT
from docketry.operators.logs import compute_case_outcomes, normalize_actions
from docketry.schema import FLAG_COLUMNS
from docketry.sources.store import Transaction
from docketry.streaming.increments import deduplicate_stream, publish_micro_batches

CASE_FLAGS = "case_flags"
WRIT_ALERTS = "writ_alerts"


def keep_case_flags(
    actions: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``case_flags`` with each case's outcome flags and last action timestamp.

    A late dismissal clears the eviction flag and a later writ sets it again. Only updated cases are upserted.
    """

    def write_batch(updated_cases: DataFrame, transaction: Transaction) -> None:
        transaction.upsert(CASE_FLAGS, updated_cases, ["case_number"])

    flags = compute_case_outcomes(actions).select(
        "case_number", *FLAG_COLUMNS, "last_action_at"
    )
    return publish_micro_batches(flags, location, CASE_FLAGS, write_batch, every)


def raise_writ_alerts(
    actions: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Append each writ to ``writ_alerts`` when first scraped. Writs with no timestamp are deduplicated per case."""

    def write_batch(new_writs: DataFrame, transaction: Transaction) -> None:
        transaction.append(WRIT_ALERTS, new_writs)

    writs = normalize_actions(actions).filter(col("action_code") == WRIT)
    alerts = deduplicate_stream(
        writs.select("case_number", col("acted_at").alias("writ_at"))
    )
    return publish_micro_batches(alerts, location, WRIT_ALERTS, write_batch, every)
