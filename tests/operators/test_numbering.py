import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, pmod, row_number, when

from docketry.operators import joins
from docketry.operators.numbering import number_rows
from tests.support.results import collect_sorted_tuples


@pytest.mark.parametrize(
    "within, broadcast_limit", [([], 100), (["group"], 100), (["group"], 10)]
)
def test_range_partitioned_numbering_matches_window_functions(
    spark, as_if_large, monkeypatch, within, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_limit)
    group = when(col("id") % 3 > 0, 7).otherwise(col("id") % 40)
    df = spark.range(1000).withColumns(
        {"group": group, "weight": pmod(F.hash("id"), lit(9))}
    )
    order = [desc("weight"), "id"]
    window = Window.partitionBy(*within)
    window_columns = {
        "row_no": row_number().over(window.orderBy(*order)),
        "group_size": count("*").over(window),
        "running_weight": F.sum("weight").over(window.orderBy(*order)),
        "group_weight": F.sum("weight").over(window),
    }
    numbered = number_rows(df, order, within=within, weight="weight")
    assert collect_sorted_tuples(
        numbered, "id", *window_columns
    ) == collect_sorted_tuples(df.withColumns(window_columns), "id", *window_columns)
