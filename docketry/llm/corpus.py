"""Helpers for reading a DataFrame as a corpus and running vectorised code over its texts in bounded memory."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    octet_length,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docketry.functions.columns import named
from docketry.llm.arrays import batch_slices
from docketry.operators.joins import split_by_key_bitmap
from docketry.scratch import checkpoint

# Vectorised code needs tens of bytes of memory per byte of text.
CHUNK_BYTES = 2 << 20


def select_text_rows(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` from every row, for row-wise operators. Null text becomes empty."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce("text", lit("")).alias("text"),
    )


def documents(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, deduplicated by id, for cross-document operators. Null text becomes empty."""
    return deduplicate_by_id(select_text_rows(docs))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row whose text sorts last for each ``doc_id``, and drop rows with a null id.

    Only the ids are shuffled to find duplicates, and only potential duplicates are shuffled as full rows.
    """
    docs = docs.where(col("doc_id").isNotNull())
    duplicate_ids_df = docs.groupBy("doc_id").count().where(col("count") > 1)
    if duplicate_ids_df.isEmpty():
        return docs
    candidates_df, unique_df = split_by_key_bitmap(
        _pack_row_struct(docs), checkpoint(duplicate_ids_df), ["doc_id"]
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("row.text"), to_json("row"))
    )
    deduplicated_df = (
        candidates_df.withColumn("place", row_number)
        .where(col("place") == 1)
        .drop("place")
    )
    return unique_df.union(deduplicated_df).select("row.*")


def exclude_ids(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join against ``excluded_df`` on ``doc_id``, keeping all columns. Definite non-matches are not shuffled."""
    excluded_df = checkpoint_and_cleanup(excluded_df.select("doc_id").distinct())
    candidates_df, unmatched_df = split_by_key_bitmap(
        _pack_row_struct(docs), excluded_df, ["doc_id"]
    )
    return unmatched_df.union(
        candidates_df.join(excluded_df, "doc_id", "left_anti")
    ).select("row.*")


def _pack_row_struct(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the full row as a struct, so input column names cannot collide with temporary ones."""
    return docs.select("doc_id", struct(*map(named, docs.columns)).alias("row"))


def text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in UTF-8 bytes."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame and delete its upstream shuffle files, which Spark would keep for a long time."""
    checkpointed_df = checkpoint(df)
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed_df


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def iter_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks of whole rows with about ``size`` bytes of ``text`` each."""
    for batch in batches:
        for row_slice in batch_slices(pc.binary_length(batch["text"]).to_numpy(), size):
            yield batch[row_slice]


def map_chunks(
    df: DataFrame, func: Callable[..., dict], ddl: str, size: int = CHUNK_BYTES
) -> DataFrame:
    """Apply ``func`` to the Arrow columns of each chunk. It must return a dict of the columns in ``ddl``."""
    schema = arrow_schema(ddl)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, size):
            yield pa.RecordBatch.from_pydict(func(*chunk.columns), schema)

    return df.mapInArrow(process_batches, ddl)


def map_groups(
    groups: GroupedData, func: Callable[[pa.Table], dict], ddl: str
) -> DataFrame:
    """Apply ``func`` to each group. It must return a dict of the columns in ``ddl``. Callers must bound group size."""
    schema = arrow_schema(ddl)
    return groups.applyInArrow(
        lambda table: pa.Table.from_pydict(func(table), schema), ddl
    )
