import itertools
import json
import random

import pytest

from docketry.operators.payloads import build_payloads
from tests.support.results import get_physical_plan, recorded_plans, collect_dicts


@pytest.mark.parametrize(("size", "partitions"), [(1, 1), (3, 7), (10, 33), (500, 4)])
def test_payloads_match_sequential_batching(
    spark, settings, as_if_large, size, partitions
):
    settings({"spark.sql.shuffle.partitions": str(partitions)})
    rng = random.Random(size)
    rows = [
        (rng.choice("aaaaaabcd"), rng.choice([None, *range(150)])) for _ in range(400)
    ]
    records = spark.createDataFrame(rows, "county string, id long")

    expected = []
    sorted_rows = sorted(rows, key=lambda row: (row[0], row[1] is not None, row[1]))
    for county, group in itertools.groupby(sorted_rows, lambda row: row[0]):
        batches = itertools.batched([record_id for _, record_id in group], size)
        expected += [
            (county, payload_no, list(ids)) for payload_no, ids in enumerate(batches)
        ]
    actual = [
        (
            row["county"],
            row["payload_no"],
            [
                record["fields"]["id"]
                for record in json.loads(row["payload"])["records"]
            ],
        )
        for row in collect_dicts(
            build_payloads(records, ["id"], ["id"], within=["county"], size=size)
        )
    ]
    assert actual == expected


def test_payload_fields_are_shuffled_once(spark):
    with recorded_plans() as intermediate_plans:
        payloads = build_payloads(
            spark.range(50).selectExpr("id", "repeat('x', id) AS wide"),
            ["wide"],
            ["id"],
        )
    assert intermediate_plans and not any(
        "repeat" in plan for plan in intermediate_plans
    )
    assert get_physical_plan(payloads).count("Exchange") == 1
