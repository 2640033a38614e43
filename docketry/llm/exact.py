"""Incremental exact deduplication of document batches against a persistent digest index."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    length,
    lit,
    replace,
    sha2,
    struct,
    unhex,
)

from docketry.llm.corpus import documents, checkpoint_and_cleanup
from docketry.operators.joins import SALT, with_salt, get_shuffle_partitions
from docketry.sources.files import Location

_WHITE_SPACE = " \t\n\x0b\x0c\r"


def text_digests(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the text ``length`` and ``digest``, the SHA-256 of the text with all whitespace removed."""
    normalized = col("text")
    for character in _WHITE_SPACE:
        normalized = replace(normalized, lit(character))
    digest = unhex(sha2(normalized, 256))
    return documents(docs).select(
        "doc_id", length("text").alias("length"), digest.alias("digest")
    )


class DigestIndex:
    """Persistent index that maps the digest of every text seen so far to its canonical document.

    The index is a Parquet table bucketed and sorted by digest, so the sort-merge join with a new batch never
    shuffles it. ``buckets`` is fixed when the index is created and defaults to the session's shuffle partition
    count; allow one bucket per ten million expected texts. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int | None = None):
        self._spark = spark
        location = Location(spark, location).qualified()
        buckets_file = Location(spark, f"{location}/_buckets")
        if not buckets_file.is_file():
            buckets_file.create_text(str(buckets or get_shuffle_partitions(spark)))
        self.buckets = int(buckets_file.read_text())
        # Spark reads bucketing metadata only from the catalog, which may be empty in a new session.
        self._table = (
            f"digest_index_{hashlib.sha256(location.encode()).hexdigest()[:24]}"
        )
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self._table} (digest BINARY, keep_id BIGINT) USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION {{location}}""",
            location=location,
        )

    def entries(self) -> DataFrame:
        """Return ``digest`` and ``keep_id`` for every indexed text."""
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table).hint("merge")

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index, partitioned to match its buckets."""
        return df.repartition(self.buckets, "digest").join(
            self.entries(), "digest", "left_anti"
        )

    def compacted(self, location: str, buckets: int | None = None) -> "DigestIndex":
        """Copy the index to a new location with one sorted file per bucket, optionally with more ``buckets``.

        Every batch adds a file to each bucket, so compact periodically. An interrupted compaction is safe to rerun.
        """
        target = DigestIndex(self._spark, location, buckets or self.buckets)
        target._append(self.entries())
        return target

    def _append(self, entries: DataFrame) -> None:
        self.unseen(entries.select("digest", "keep_id")).write.insertInto(self._table)

    def add(self, docs: DataFrame) -> DataFrame:
        """Append a batch's new digests to the index and map each of its documents to the canonical document.

        Texts are compared ignoring whitespace, so null, empty and blank texts are all equal. An already indexed text
        keeps its canonical document. For a new text, the longest document is kept, with ties broken by smallest id.
        Idempotent: rerunning a completed or interrupted batch appends only missing entries and gives the same result.

        Returns ``doc_id``, ``keep_id``, ``group_size`` (the number of documents in the batch with that text),
        ``kept`` and ``digest`` for each row of ``documents(docs)``.
        """
        digests = with_salt(checkpoint_and_cleanup(text_digests(docs)), ["doc_id"])
        digest_groups = digests.groupBy("digest").agg(
            F.min(struct(-col("length"), "doc_id"))["doc_id"].alias("keep_id"),
            count("*").alias("group_size"),
            collect_set(SALT).alias(SALT),
        )
        digest_groups = checkpoint_and_cleanup(digest_groups)
        self._append(digest_groups)

        canonical = (
            digest_groups.drop("keep_id")
            .repartition(self.buckets, "digest")
            .join(self.entries(), "digest")
        )
        return digests.join(
            canonical.withColumn(SALT, explode(SALT)), ["digest", SALT]
        ).select(
            "doc_id",
            "keep_id",
            "group_size",
            (col("doc_id") == col("keep_id")).alias("kept"),
            "digest",
        )
