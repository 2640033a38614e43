"""Clustering of related landlords and cases using connected components."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    min_by,
    struct,
    transform,
    when,
)

from docketry.functions import parties
from docketry.functions.case_numbers import is_case_number
from docketry.functions.text import code, is_filled_in
from docketry.operators.components import (
    connected_components,
    build_one_edit_edges,
    build_shared_key_edges,
)
from docketry.operators.joins import salted_join, with_group_aggregates
from docketry.operators.logs import compute_case_outcomes
from docketry.operators.numbering import number_rows
from docketry.scratch import checkpoint

# Shorter names that differ by one character are too often different landlords.
MIN_TYPO_LENGTH = 10


def _plaintiff_cases(party_lines: DataFrame) -> DataFrame:
    """Return the distinct pairs of plaintiff code (as ``node``) and case number."""
    is_named_plaintiff = (col("party_type") == parties.PLAINTIFF) & is_filled_in(
        "party_name"
    )
    plaintiffs = party_lines.filter(is_case_number() & is_named_plaintiff)
    return checkpoint(
        plaintiffs.select(code("party_name").alias("node"), "case_number").distinct()
    )


def with_component(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the connected ``component`` to rows of ``node`` and ``case_number``; isolated nodes form their own."""
    labelled = salted_join(
        df, connected_components(edges), ["node"], spread_by=["case_number"], how="left"
    )
    return checkpoint(labelled.withColumn("component", coalesce("component", "node")))


def _with_component_metrics(
    labelled: DataFrame, cases: DataFrame, *metrics: Column
) -> DataFrame:
    """Return one row per node, with its component's ``size`` and ``metrics`` aggregated over the component's cases."""
    nodes = labelled.select("node", "component").distinct()
    sizes = nodes.groupBy("component").agg(count("*").alias("size"))
    components = sizes.join(cases.groupBy("component").agg(*metrics), "component")
    return salted_join(nodes, components, ["component"], spread_by=["node"]).select(
        "node", *components.columns
    )


def cluster_plaintiff_names(
    party_lines: DataFrame, min_length: int = MIN_TYPO_LENGTH
) -> DataFrame:
    """Assign each plaintiff code to a cluster of codes connected by single edits."""
    filings = _plaintiff_cases(party_lines)
    labelled = with_component(
        filings, build_one_edit_edges(filings.select("node").distinct(), min_length)
    )
    clusters = _with_component_metrics(
        labelled, labelled, count_distinct("case_number").alias("cases")
    )
    return clusters.toDF(
        "plaintiff_code", "cluster_code", "cluster_size", "cluster_cases"
    )


def build_portfolios(party_lines: DataFrame, actions: DataFrame) -> DataFrame:
    """Assign each plaintiff code to a portfolio of connected co-plaintiffs, with its case and eviction counts."""
    filings = _plaintiff_cases(party_lines)
    labelled = with_component(
        filings, build_shared_key_edges(filings, "node", ["case_number"])
    )
    cases = labelled.groupBy("case_number").agg(F.min("component").alias("component"))
    with_outcomes = cases.join(compute_case_outcomes(actions), "case_number", "left")
    metrics = count("*").alias("cases"), count_if("evicted_flag").alias("evictions")
    portfolios = _with_component_metrics(labelled, with_outcomes, *metrics)
    return portfolios.toDF(
        "plaintiff_code",
        "portfolio_code",
        "portfolio_size",
        "portfolio_cases",
        "portfolio_evictions",
    )


def group_cases_by_household(cases: DataFrame) -> DataFrame:
    """Number each case chronologically among the cases of the same landlord against the same household.

    Graph nodes are tenancies (landlord-tenant pairs), and each case connects the tenancies it names, so a
    tenancy with a million cases is still one node. A case without any tenancy forms its own group.
    """
    landlord = col("landlord")
    tenancies = transform(
        parties.tenant_codes(parties.split_defendant_names("defendant")),
        lambda tenant: concat_ws("|", landlord, tenant),
    )
    keyed = cases.withColumn("landlord", code("plaintiff")).withColumn(
        "tenancies", when(landlord != "", tenancies)
    )
    node = coalesce(array_min("tenancies"), concat(lit("|"), "case_number"))
    keyed = checkpoint(
        keyed.select("case_number", "hearing_date", "tenancies", node.alias("node"))
    )

    labelled = with_component(
        keyed.drop("tenancies"),
        keyed.select("node", explode("tenancies").alias("other")),
    )
    sort_cols = ["hearing_date", "case_number"]
    first_case = min_by("case_number", struct(*sort_cols)).alias("first_case")
    with_first_case = with_group_aggregates(
        labelled, ["component"], first_case, spread_by=["case_number"]
    ).select(*sort_cols, "first_case")
    numbered = number_rows(with_first_case, sort_cols, within=["first_case"])
    return numbered.select(
        "case_number", "first_case", col("row_no").alias("filing_no"), "group_size"
    )
