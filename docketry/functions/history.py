"""Format and parse action histories (``time|action|status`` entries joined by ``', '``) and derive case outcomes."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    concat,
    concat_ws,
    exists,
    lit,
    regexp_extract_all,
    split,
    struct,
    substring_index,
    transform,
)

from docketry.functions.columns import ColumnOrName, as_column, let
from docketry.functions.dates import readable_time
from docketry.functions.text import code, null_to_empty

# Action codes that determine a case's outcome.
WRIT = "WRITOFRESTITUTION"
DISMISSALS = ("DISMISSEDWITHPREJUDICE", "DISMISSEDWITHOUTPREJUDICE")

ACTION_FIELDS = ("act_date", "act_description", "act_status")

# Prefilter: capture time and action where the action's initial matches an outcome code, so only these are normalized.
_INITIALS = "".join(sorted({action[0] for action in (WRIT, *DISMISSALS)}))
_CANDIDATE = rf",((?>[^,|]*)\|(?>[^\p{{L}}\p{{N}},|]*)(?i:[{_INITIALS}])[^,|]*)"


def render_history(actions: ColumnOrName) -> Column:
    """Serialize an array of structs with ``ACTION_FIELDS`` to a history string, preserving order."""
    entries = transform(
        actions,
        lambda action: concat_ws(
            "|", *[null_to_empty(action[f]) for f in ACTION_FIELDS]
        ),
    )
    return array_join(entries, ", ")


def split_entries(history: ColumnOrName) -> Column:
    """Split a history string into its comma-separated entries."""
    return split(history, ",")


def split_fields(entry: ColumnOrName) -> Column:
    """Split a pipe-delimited entry into fields: time, action and status if it is well formed."""
    return split(entry, r"\|")


def is_eviction_in_effect(
    has_writ: ColumnOrName, latest_writ: ColumnOrName, latest_dismissal: ColumnOrName
) -> Column:
    """Check whether a writ was issued with no dismissal at or after it. The writ stands if either timestamp is null."""
    return as_column(has_writ) & coalesce(
        as_column(latest_dismissal) < as_column(latest_writ), lit(True)
    )


def extract_outcome_actions(history: ColumnOrName) -> Column:
    """Extract the writs and dismissals from a history as a non-null array of ``(time, code)`` string structs."""

    def parse_entry(entry: Column) -> Column:
        time = substring_index(entry, "|", 1)
        action = substring_index(entry, "|", -1)
        return struct(time.alias("time"), code(action).alias("code"))

    candidates = regexp_extract_all(
        concat(lit(","), null_to_empty(history)), lit(_CANDIDATE), 1
    )
    return F.filter(
        transform(candidates, parse_entry),
        lambda action: action["code"].isin(WRIT, *DISMISSALS),
    )


def outcome(history: ColumnOrName) -> Column:
    """Return a struct of the non-null flags ``writ_of_restitution`` and ``evicted_flag``.

    The history is split once, and timestamps are parsed only for cases that have a writ.
    """

    def is_writ(action: Column) -> Column:
        return action["code"] == WRIT

    def get_latest_timestamp(actions: Column) -> Column:
        return array_max(
            transform(actions, lambda action: readable_time(action["time"]))
        )

    def compute_flags(actions: Column) -> Column:
        has_writ = exists(actions, is_writ)
        writs = F.filter(actions, is_writ)
        dismissals = F.filter(actions, lambda action: ~is_writ(action))
        is_evicted = is_eviction_in_effect(
            has_writ, get_latest_timestamp(writs), get_latest_timestamp(dismissals)
        )
        return struct(
            has_writ.alias("writ_of_restitution"), is_evicted.alias("evicted_flag")
        )

    return let(extract_outcome_actions(history), compute_flags)
