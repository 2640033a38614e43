"""Build the party columns of a case record from party rows, and extract tenants from those columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    lit,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from docketry.functions.columns import ColumnOrName, let, array_index_of
from docketry.functions.text import code, null_to_empty

PLAINTIFF = "PLAINTIFF"
DEFENDANT = "DEFENDANT"

# Normalised defendant names that do not identify an actual party.
_PLACEHOLDER_CODES = ("", "ALLOTHEROCCUPANTS")


def filter_by_role(parties: ColumnOrName, role: str) -> Column:
    """Filter an array of party structs to those whose ``party_type`` equals ``role``."""
    return F.filter(parties, lambda party: party["party_type"] == role)


def party_lists(parties: ColumnOrName) -> dict[str, Column]:
    """Build the four party columns from an ordered array of ``(party_type, party_name, attorney_name)``.

    Empty names are preserved so that attorneys stay aligned with their clients. A role with no parties
    yields null.
    """

    def concat_names(role: str, field: str, separator: str) -> Column:
        names = filter_by_role(parties, role)[field]
        return when(size(names) > 0, array_join(names, separator, null_replacement=""))

    return {
        "plaintiff": concat_names(PLAINTIFF, "party_name", ", "),
        "defendant": concat_names(DEFENDANT, "party_name", "| "),
        "plaintiff_attorney": concat_names(PLAINTIFF, "attorney_name", ", "),
        "defendant_attorney": concat_names(DEFENDANT, "attorney_name", ", "),
    }


def split_defendant_names(defendant: ColumnOrName) -> Column:
    """Split a pipe-delimited ``defendant`` string into names, without trimming them."""
    return split(null_to_empty(defendant), r"\|")


def clean_defendant_names(names: ColumnOrName) -> Column:
    """Trim an array of defendant names and drop placeholders. Duplicates are kept."""
    return F.filter(
        transform(names, lambda name: trim(name)),
        lambda name: ~code(name).isin(*_PLACEHOLDER_CODES),
    )


def _remove_placeholders(codes: Column) -> Column:
    return array_except(codes, lit(list(_PLACEHOLDER_CODES)))


def tenant_codes(names: ColumnOrName) -> Column:
    """Return the distinct normalised codes of an array of defendant names, excluding placeholders."""
    return _remove_placeholders(transform(names, code))


def tenants(names: ColumnOrName) -> Column:
    """Return the ``tenant_codes`` as ``(code, name)`` structs, using each tenant's first spelling, trimmed."""

    def deduplicate_by_code(entries: Column, codes: Column) -> Column:
        return transform(
            _remove_placeholders(codes),
            lambda tenant_code: entries[array_index_of(codes, tenant_code)],
        )

    normalised = transform(
        names, lambda name: struct(code(name).alias("code"), trim(name).alias("name"))
    )
    return let(
        normalised,
        lambda entries: let(
            entries["code"], lambda codes: deduplicate_by_code(entries, codes)
        ),
    )
