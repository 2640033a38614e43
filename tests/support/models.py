"""Independent pure-Python reference implementations used to verify the library's results."""

import re
from collections.abc import Hashable, Iterable
from datetime import datetime, timezone

_TIME_FORMATS = {
    "": "",
    r" \d\d:\d\d:\d\d": " %H:%M:%S",
    r" \d\d?:\d\d [AP]M": " %I:%M %p",
}
_DATE_FORMATS = {r"\d{4}-\d\d-\d\d": "%Y-%m-%d", r"\d\d?/\d\d?/\d{4}": "%m/%d/%Y"}
_DISMISSAL_PATTERN = "DISMISSEDWITH(OUT)?PREJUDICE"


def parse_timestamp(text: str | None) -> datetime | None:
    text = re.sub(r"^(\d+/\d+/)(\d\d)(?= |$)", r"\g<1>20\2", (text or "").strip(" "))
    for date_pattern, date_format in _DATE_FORMATS.items():
        for time_pattern, time_format in _TIME_FORMATS.items():
            if re.fullmatch(date_pattern + time_pattern, text, re.ASCII):
                try:
                    parsed = datetime.strptime(text, date_format + time_format)
                except ValueError:
                    return None
                return (
                    parsed.replace(tzinfo=timezone.utc)
                    if 1900 <= parsed.year <= 2099
                    else None
                )
    return None


def code(text: str | None) -> str:
    return "".join(filter(str.isalnum, text or "")).upper()


def outcome(history: str | None) -> dict[str, bool]:
    entries = [(entry + "|").split("|") for entry in (history or "").split(",")]
    writ_times = [
        parse_timestamp(time)
        for time, description, *_ in entries
        if code(description) == "WRITOFRESTITUTION"
    ]
    dismissal_times = [
        parse_timestamp(time)
        for time, description, *_ in entries
        if re.fullmatch(_DISMISSAL_PATTERN, code(description))
    ]
    valid_writ_times = list(filter(None, writ_times))
    is_dismissed = bool(valid_writ_times) and any(
        time and time >= max(valid_writ_times) for time in dismissal_times
    )
    return {
        "writ_of_restitution": bool(writ_times),
        "evicted_flag": bool(writ_times) and not is_dismissed,
    }


def is_eviction_hearing(row: dict) -> bool:
    has_case_number = row["case_number"] not in (None, "", "nan")
    return (
        row["case_type"] == "FED"
        and has_case_number
        and bool(parse_timestamp(row["hearing_date"]))
    )


def components(edges: Iterable[tuple[Hashable, Hashable]]) -> dict:
    """Map each node in ``edges`` to the smallest node in its connected component."""
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))
