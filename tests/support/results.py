"""Helpers for collecting and normalizing Spark and DuckDB results for comparison."""

import json
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.classic import dataframe as classic

from docketry.schema import INPUT_SCHEMAS


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, preserving row order."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = [tuple(row[name] for name in columns or row) for row in collect_dicts(df)]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_by_key(df: DataFrame, key: str = "case_number") -> dict:
    """Collect rows into a dictionary indexed by the key column, which must be unique."""
    rows = collect_dicts(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def evaluate(
    spark: SparkSession, column_fn: Callable[[str], Column], texts: Sequence[str | None]
) -> dict:
    """Apply a column function to each string and return a mapping of input to result."""
    df = spark.createDataFrame(
        pa.table({"text": pa.array(texts, pa.string())})
    ).repartition(2)
    return {
        row["text"]: row["value"]
        for row in collect_dicts(df.withColumn("value", column_fn("text")))
    }


def _normalize_value(column: str, value):
    if column == "payload":
        return json.dumps(json.loads(value), sort_keys=True)
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return round(value, 9)
    return tuple(value) if isinstance(value, list) else value


def to_multiset(result: DataFrame | pa.Table) -> Counter:
    """Return a multiset of normalized rows for order-independent comparison."""
    rows = (
        collect_dicts(result) if isinstance(result, DataFrame) else result.to_pylist()
    )
    return Counter(
        tuple((name, _normalize_value(name, value)) for name, value in row.items())
        for row in rows
    )


def run_duckdb_sql(sql: str, data_dir: Path) -> pa.Table:
    """Run a SQL query in DuckDB against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return written + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame checkpointed or written within the context."""
    plans = []

    def with_plan_recording(method: Callable) -> Callable:
        def wrapper(df: DataFrame, *args):
            plans.append(get_physical_plan(df))
            return method(df, *args)

        return wrapper

    df_cls = classic.DataFrame
    patches = {
        "checkpoint": with_plan_recording(df_cls.checkpoint),
        "write": property(with_plan_recording(df_cls.write.fget)),
    }
    with patch.multiple(df_cls, **patches):
        yield plans
