"""Entity resolution for tenants across city and county cases, to measure repeated displacement.

Court records have no birth dates or addresses, so a name match needs supporting evidence before two cases are
attributed to one person. A tenancy is a (tenant name, landlord) pair. Two tenancies match if

- they differ only by a single edit in the name or in the landlord, unless that value is very short,
- the names are equal and so is the whole household of two or more tenants,
- the names are equal and rare enough that a name collision is unlikely, or
- both names are that rare, a single edit apart, and one has a surname or given name that no other name shares.

A tenant is a connected component of matching tenancies. Sharing a common name is not enough to match.
"""

import unicodedata
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    least,
    length,
    lit,
    lpad,
    md5,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    translate,
    when,
    xxhash64,
)

from docketry.analytics.networks import MIN_TYPO_LENGTH, with_component
from docketry.functions import parties
from docketry.functions.columns import once
from docketry.functions.text import code, is_filled_in
from docketry.operators.components import build_one_edit_edges, build_shared_key_edges
from docketry.operators.joins import salted_join
from docketry.scratch import checkpoint

# A name is rare if its expected number of collisions among all observed names is below this threshold.
MAX_NAME_COLLISIONS = 0.01

# Maps each accented uppercase Latin letter to its base letter.
_UNACCENTED_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xC0, 0x180))
    if letter.isupper()
}


def _unaccented_code(text: Column) -> Column:
    """Normalize text and strip accents, which clerks often omit."""
    return translate(
        code(text), "".join(_UNACCENTED_LETTERS), "".join(_UNACCENTED_LETTERS.values())
    )


def extract_tenant_mentions(
    city_cases: DataFrame, county_cases: DataFrame
) -> DataFrame:
    """Return one row per case and ``tenant_name``, with the case's ``source``, landlord, outcome and ``household``.

    Defendants are pipe-delimited in city cases and semicolon-delimited in county cases. County outcomes are unknown.
    """
    city = city_cases.withColumns(
        {"source": lit("city"), "names": parties.split_defendant_names("defendant")}
    )
    county = county_cases.withColumns(
        {
            "source": lit("county"),
            "names": split("defendant", ";"),
            "evicted_flag": lit(False),
        }
    )
    columns = ("source", "case_number", "plaintiff", "evicted_flag")
    cases = city.select(*columns, "names").union(county.select(*columns, "names"))
    household = when(size("tenants") > 1, xxhash64(sort_array("tenants.code")))
    households = cases.select(
        *columns, once(tenants=parties.tenants("names"))
    ).withColumn("household", household)
    return households.select(
        *columns, "household", explode("tenants.name").alias("tenant_name")
    )


def _with_tenancy(mentions: DataFrame) -> DataFrame:
    """Add the normalized ``name`` as ``SURNAME|GIVEN``, the ``landlord``, and a hash of both as ``node``."""
    surname_first = regexp_replace(
        "tenant_name", r"^([^,]*[^\s,])\s+([^\s,]+)\z", "$2, $1"
    )
    surname = _unaccented_code(substring_index(surname_first, ",", 1))
    given_name = _unaccented_code(regexp_extract(surname_first, r"(?s),(.*)", 1))
    # A missing landlord must not link cases, so fall back to a hash of the case number.
    landlord = when(
        is_filled_in("plaintiff"), _unaccented_code(col("plaintiff"))
    ).otherwise(md5("case_number"))
    normalized = mentions.withColumns(
        {"name": concat_ws("|", surname, given_name), "landlord": landlord}
    )
    return normalized.withColumn("node", xxhash64("name", "landlord")).drop("plaintiff")


def _classify_names(tenancies: DataFrame, max_collisions: float) -> DataFrame:
    """Return each name's number of ``landlords``, its ``first`` tenancy, and its ``is_rare`` and ``is_odd`` flags.

    A name is rare if it would seldom recur under random pairing of surnames and given names. It is odd if its
    surname or its given name appears in no other name.
    """
    names = tenancies.groupBy("name").agg(
        count("*").alias("landlords"), F.min("node").alias("first")
    )
    name_parts = {
        "surname": substring_index("name", "|", 1),
        "given": substring_index("name", "|", -1),
    }
    with_counts = names = checkpoint(names.withColumns(name_parts))
    for part in name_parts:
        part_counts = names.groupBy(part).agg(
            count("*").cast("double").alias(f"with_{part}")
        )
        with_counts = salted_join(
            with_counts, part_counts, [part], spread_by=["name"], keys_from=names
        )
    is_full_name = (col("surname") != "") & (length("given") > 1)
    is_rare = is_full_name & (
        col("with_surname") * col("with_given") < max_collisions * names.count()
    )
    has_unique_part = least("with_surname", "with_given") == 1
    return with_counts.select(
        "name",
        "landlords",
        "first",
        is_rare.alias("is_rare"),
        has_unique_part.alias("is_odd"),
    )


def _build_rare_name_edges(tenancies: DataFrame) -> DataFrame:
    rare = tenancies.filter("is_rare")
    names = rare.filter(col("node") == col("first")).withColumn(
        "node", struct("is_odd", "first")
    )
    typo_edges = build_one_edit_edges(names, MIN_TYPO_LENGTH, "name").filter(
        col("node.is_odd") | col("other.is_odd")
    )
    return (
        rare.select("node", "first")
        .union(typo_edges.select("node.first", "other.first"))
        .toDF("node", "other")
    )


def _build_edges(mentions: DataFrame, max_collisions: float) -> DataFrame:
    tenancies = mentions.select("node", "name", "landlord").distinct()
    classified_names = _classify_names(tenancies, max_collisions)
    tenancies = checkpoint(
        salted_join(tenancies, classified_names, ["name"], spread_by=["node"])
    )
    with_landlord_hash = tenancies.withColumn("landlord", xxhash64("landlord"))
    edge_sets = [
        build_one_edit_edges(
            with_landlord_hash, MIN_TYPO_LENGTH, "name", within=["landlord"]
        ),
        build_one_edit_edges(
            tenancies.filter(col("landlords") > 1),
            MIN_TYPO_LENGTH,
            "landlord",
            within=["first"],
        ),
        build_shared_key_edges(
            mentions.select("node", "name", "household").distinct(),
            "node",
            ["name", "household"],
        ),
        _build_rare_name_edges(tenancies),
    ]
    return reduce(DataFrame.union, edge_sets)


def link_tenants(
    mentions: DataFrame, max_collisions: float = MAX_NAME_COLLISIONS
) -> DataFrame:
    """Assign each mention a ``tenant_id``, with that tenant's case and eviction counts and a city-and-county flag."""
    mentions = checkpoint(_with_tenancy(mentions))
    mention_keys = ("source", "case_number", "tenant_name")
    labelled = with_component(
        mentions.select(*mention_keys, "evicted_flag", "node"),
        _build_edges(mentions, max_collisions),
    )
    cases = labelled.select(
        "component", "source", "case_number", "evicted_flag"
    ).distinct()
    tenant_metrics = cases.groupBy("component").agg(
        count("*").alias("num_cases"),
        count_if("evicted_flag").alias("num_evictions"),
        (bool_or(col("source") == "city") & bool_or(col("source") == "county")).alias(
            "in_city_and_county"
        ),
    )
    tenant_id = lpad(F.hex("component"), 16, "0").alias("tenant_id")
    linked = salted_join(
        labelled, tenant_metrics, ["component"], spread_by=["case_number"]
    )
    return linked.select(*mention_keys, tenant_id, *tenant_metrics.columns[1:])
