"""Test tenant record linkage against ground-truth identities. All names and typos are synthetic."""

import random
from collections import Counter
from string import ascii_uppercase

import pytest

from docketry.analytics.linkage import link_tenants, extract_tenant_mentions
from tests.support.results import collect_dicts

_CASES_SCHEMA = (
    "case_number string, plaintiff string, defendant string, evicted_flag boolean"
)
OAK = "OAK FLATS HOLDINGS"
ELM = "ELM TERRACE TRUST"

LINKAGE_CASES = {
    "common": (OAK, "SMITHSON, JOHN"),
    "common-typo": (OAK, "Smitson, John"),
    "common-landlord-typo": ("OAK FLATS HOLDNGS", "John Smithson"),
    "namesake": (ELM, "SMITHSON, JOHN"),
    "no-landlord": ("", "SMITHSON, JOHN"),
    "no-landlord-again": (None, "SMITHSON, JOHN"),
    "couple": (
        "FIR COURT RENTALS",
        "SMITHSON, JOHN| SMITHSON, MARY| ALL OTHER OCCUPANTS",
    ),
    "county-couple": ("YEW PARK HOMES", "SMITHSON, MARY; SMITHSON, JOHN"),
    "rare": (OAK, "QUÉZBANK, ILSABET| Quezbank, Ilsabet"),
    "county-rare-typo": (ELM, "QUEZBANK, ILSBET"),
    "nobody": (OAK, "ALL OTHER OCCUPANTS| |"),
    "county-nobody": (OAK, None),
}


def _word(rng: random.Random) -> str:
    return "".join(rng.choices(ascii_uppercase, k=7))


@pytest.fixture(scope="module")
def linked(spark):
    """Link ``LINKAGE_CASES`` plus random cases for 4,000 people, whose case numbers start with the person's ID."""
    rng = random.Random(31)
    surnames = ["SMITHSON"] * 100 + [_word(rng) for _ in range(3000)]
    given_names = ["JOHN", "MARY"] * 30 + [_word(rng) for _ in range(600)]
    landlords = [f"{_word(rng)} HOMES" for _ in range(300)]
    cases = [
        (case_number, *parties, True) for case_number, parties in LINKAGE_CASES.items()
    ]
    for person_id in range(4000):
        name = f"{rng.choice(surnames)}, {rng.choice(given_names)}"
        landlord = rng.choice(landlords)
        for case_index in range(rng.choice([1, 1, 2, 3])):
            typo_index = rng.randrange(7) if rng.random() < 0.1 else len(name)
            landlord = rng.choice([landlord, rng.choice(landlords)])
            court = rng.choice(["city", "county"])
            cases.append(
                (
                    f"{person_id}/{case_index}/{court}",
                    landlord,
                    name[:typo_index] + name[typo_index + 1 :],
                    None,
                )
            )
    df = spark.createDataFrame(cases, _CASES_SCHEMA)
    in_county = df.case_number.contains("county")
    return collect_dicts(
        link_tenants(
            extract_tenant_mentions(df.filter(~in_county), df.filter(in_county))
        )
    )


def get_same_tenant_cases(linked, case_number: str) -> set[str]:
    tenant_ids = {
        row["tenant_id"] for row in linked if row["case_number"] == case_number
    }
    return {row["case_number"] for row in linked if row["tenant_id"] in tenant_ids}


def test_common_name_match_requires_same_landlord_or_household(linked):
    assert get_same_tenant_cases(linked, "common") == {
        "common",
        "common-typo",
        "common-landlord-typo",
    }
    assert get_same_tenant_cases(linked, "couple") == {"couple", "county-couple"}
    assert get_same_tenant_cases(linked, "no-landlord") == {"no-landlord"}


def test_rare_name_links_across_city_and_county_despite_typo(linked):
    rare_rows = [
        row for row in linked if row["case_number"] in ("rare", "county-rare-typo")
    ]
    assert len(rare_rows) == 3 and len({row["tenant_id"] for row in rare_rows}) == 1
    assert {
        (row["num_cases"], row["num_evictions"], row["in_city_and_county"])
        for row in rare_rows
    } == {(2, 1, True)}


def test_placeholder_names_are_excluded(linked):
    assert not [row for row in linked if row["case_number"].endswith("nobody")]


def test_pairwise_precision_and_recall_meet_thresholds(linked):
    assignments = [
        (row["case_number"].split("/")[0], row["tenant_id"])
        for row in linked
        if "/" in row["case_number"]
    ]

    def count_pairs(labels) -> int:
        return sum(count * (count - 1) // 2 for count in Counter(labels).values())

    true_positives = count_pairs(assignments)
    assert (
        true_positives / count_pairs(tenant_id for _, tenant_id in assignments) >= 0.98
    )
    assert (
        true_positives / count_pairs(person_id for person_id, _ in assignments) >= 0.88
    )
