"""Atomic multi-table commits, so readers never see partially written or inconsistent tables.

Each table write goes to its own immutable segment directory::

    LOCATION/all_cases/segment=0000000007-000-5f3a9c1e/part-....parquet
    LOCATION/_commits/0000000007.json

The latest commit file lists each table's segments and the inputs already applied. It is written last, so a
failed job publishes nothing and is safe to rerun, and a job can overwrite a table it is reading. Each location
supports a single writer at a time. Nothing is ever deleted: ``superseded_folders`` lists the directories that
a retention policy can remove.
"""

import itertools
import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, rank
from pyspark.sql.types import StructType

from docketry.functions.columns import named
from docketry.operators.joins import join_lookup, prefiltered_semi_join
from docketry.scratch import checkpoint
from docketry.sources.files import Location, literally
from docketry.threads import run_concurrently

log = logging.getLogger(__name__)

_SEGMENT = "segment"
# Partition column for ``replace_parts``. Values must be short, path-safe strings.
PART = "_part"
_MOST_PUSHED_KEYS = 200

# Tiered compaction: this many segments of one generation are merged into one segment of the next. This keeps
# the segment count low under small appends, while rewriting each row only a logarithmic number of times.
SEGMENTS_PER_GENERATION = 16


@dataclass
class _Table:
    schema: dict
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    partition_by: Sequence[str] = ()
    key: Sequence[str] = ()
    generations: dict[str, int] = field(default_factory=dict)
    parts: dict[str, str] = field(default_factory=dict)

    @property
    def is_keyed_by_folder(self) -> bool:
        """Whether a key identifies a whole partition rather than a single row."""
        return bool(self.key) and set(self.key) <= set(self.partition_by)

    @property
    def segments(self) -> list[str]:
        """Segment IDs, oldest first."""
        return sorted(self.generations)

    def of_generation(self, generation: int) -> list[str]:
        return [
            segment
            for segment in self.segments
            if self.generations[segment] == generation
        ]


class Snapshot:
    """A consistent view of a location's tables as of one commit.

    ``applied`` lists the IDs of the batches already applied, and ``increments`` counts the micro-batches
    of the stream that feeds the tables.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self.version = self._newest_version()
        state = (
            json.loads(self._commit_file(self.version).read_text())
            if self.version
            else {}
        )
        self.applied: list[str] = state.get("applied", [])
        self.increments: int = state.get("increments", 0)
        self._tables = {
            name: _Table(**table) for name, table in state.get("tables", {}).items()
        }

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def folders(self, name: str) -> list[str]:
        """Return a table's segment directories, oldest first."""
        return [self._folder(name, segment) for segment in self._tables[name].segments]

    def parts(self, name: str) -> list[str]:
        """Return the partitions of a table written by ``replace_parts``, or an empty list for any other name."""
        return sorted(self._tables[name].parts) if name in self else []

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally only the given ``partitions``. Raises ``KeyError`` if it is not published."""
        if name not in self:
            raise KeyError(
                f"{self.location} has no table {name}; it has {list(self) or 'none'}."
            )
        table = self._tables[name]
        if PART not in table.partition_by:
            return self._resolve(name, table.segments)
        selected = [
            f"'{segment}/{part}'"
            for part, segment in table.parts.items()
            if partitions is None or part in partitions
        ]
        partition_filter = (
            f"{_SEGMENT} || '/' || {PART} IN ({', '.join(selected) or 'NULL'})"
        )
        return (
            self._scan(name, table.segments)
            .filter(partition_filter)
            .drop(_SEGMENT, PART)
        )

    def lookup(self, name: str, lookup_keys: DataFrame) -> DataFrame:
        """Return the rows of an upserted table that match ``lookup_keys``, which is evaluated several times.

        Unmatched rows are not shuffled. Key and partition columns with few distinct lookup values get a pushed-down
        filter, which lets the scan skip most of a table written in key order.
        """
        table = self._tables[name]
        rows = self._scan(name, table.segments)
        for column in (*table.partition_by, *table.key):
            values = [
                value
                for [value] in lookup_keys.select(column)
                .distinct()
                .take(_MOST_PUSHED_KEYS + 1)
            ]
            if len(values) <= _MOST_PUSHED_KEYS:
                rows = rows.filter(col(column).isin(values))
        rows = prefiltered_semi_join(rows, lookup_keys, table.key)
        # Keys are unique within a segment.
        recency_rank = rank().over(
            Window.partitionBy(*table.key).orderBy(desc(_SEGMENT))
        )
        return (
            rows.withColumn("_age", recency_rank)
            .filter(col("_age") == 1)
            .drop("_age", _SEGMENT)
        )

    def _newest_version(self) -> int:
        """Find the latest commit version by exponential search, relying on versions being consecutive.

        Falls back to a listing only if the first commit is missing: the store is new, or its oldest commits expired.
        """
        if not self._commit_file(1).is_file():
            latest_file = Location(
                self.spark, f"{literally(self.location)}/_commits/*.json"
            ).last_match()
            return int(latest_file.removesuffix(".json")) if latest_file else 0
        upper_bound = 2
        while self._commit_file(upper_bound).is_file():
            upper_bound *= 2
        versions = range(upper_bound // 2 + 1, upper_bound)
        return upper_bound // 2 + bisect_left(
            versions, True, key=lambda version: not self._commit_file(version).is_file()
        )

    def _commit_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.location}/_commits/{version:010d}.json")

    def _folder(self, name: str, segment: str) -> str:
        return f"{self.location}/{name}/{_SEGMENT}={segment}"

    def _scan(self, name: str, segments: Sequence[str]) -> DataFrame:
        table = self._tables[name]
        schema = StructType.fromJson(table.schema).add(_SEGMENT, "string")
        paths = [literally(self._folder(name, segment)) for segment in segments]
        rows = self.spark.read.load(
            paths,
            table.format,
            schema,
            basePath=f"{self.location}/{name}",
            **table.options,
        )
        return rows.select(*map(named, schema.names)) if table.partition_by else rows

    def _resolve(self, name: str, segments: Sequence[str]) -> DataFrame:
        """Merge the segments on read. For keyed tables, keep only the rows from each key's latest segment."""
        table = self._tables[name]
        rows = self._scan(name, segments)
        key = list(table.key)
        if key and len(segments) > 1:
            latest_segments = (
                self._scan(name, segments[1:])
                .groupBy(*key)
                .agg(F.max(_SEGMENT).alias("_newest"))
            )
            if table.is_keyed_by_folder:
                joined = join_lookup(
                    rows, checkpoint(latest_segments), *key, spread_by=rows.columns
                )
            else:
                joined = rows.join(latest_segments, key, "left")
            is_current = col("_newest").isNull() | (col("_newest") == col(_SEGMENT))
            rows = joined.filter(is_current).select(*map(named, rows.columns))
        return rows.drop(_SEGMENT)


class Transaction(Snapshot):
    """A snapshot with staged writes that are invisible to other readers until committed.

    The ``table_config`` keyword arguments set a new table's ``format``, ``options`` and ``partition_by``.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._writes = itertools.count()

    def replace(self, name: str, rows: DataFrame, **table_config) -> None:
        """Overwrite the table with ``rows``."""
        self._tables[name] = _Table(rows.schema.jsonValue(), **table_config)
        self._write(name, rows)

    def replace_parts(
        self, name: str, rows: DataFrame, retained_partitions: Collection[str] = ()
    ) -> None:
        """Overwrite the table with ``rows`` partitioned by ``PART``, carrying over ``retained_partitions`` as is."""
        partitions = {
            part: self._tables[name].parts[part] for part in retained_partitions
        }
        table = _Table(
            rows.schema.jsonValue(),
            partition_by=[PART],
            generations=dict.fromkeys(partitions.values(), 0),
        )
        self._tables[name] = table
        segment = self._write(name, rows)
        entries = Location(self.spark, self._folder(name, segment)).names()
        table.parts = partitions | {
            entry.partition("=")[2]: segment
            for entry in entries
            if entry.startswith(f"{PART}=")
        }

    def append(self, name: str, rows: DataFrame, **table_config) -> None:
        """Append ``rows`` to the table. Raises ``ValueError`` if the column names do not match."""
        table = self._tables.setdefault(
            name, _Table(rows.schema.jsonValue(), **table_config)
        )
        if mismatched_columns := set(rows.columns).symmetric_difference(
            StructType.fromJson(table.schema).names
        ):
            raise ValueError(
                f"The rows and the table {name} differ in the columns {sorted(mismatched_columns)}."
            )
        self._write(name, rows)
        self._compact(name)

    def upsert(
        self, name: str, rows: DataFrame, key: Sequence[str], **table_config
    ) -> None:
        """Upsert ``rows`` by ``key``, which must be non-null. Only the new rows are written (merge-on-read)."""
        self.append(name, rows, key=key, **table_config)

    def commit(self) -> None:
        """Commit all writes atomically. Raises ``FileExistsError`` if another job committed in the meantime."""
        tables = {name: asdict(table) for name, table in self._tables.items()}
        state = {
            "applied": self.applied,
            "increments": self.increments,
            "tables": tables,
        }
        self._commit_file(self.version + 1).create_text(json.dumps(state))
        self.version += 1

    def _write(self, name: str, rows: DataFrame, generation: int = 0) -> str:
        table = self._tables[name]
        segment = (
            f"{self.version + 1:010d}-{next(self._writes):03d}-{uuid.uuid4().hex[:8]}"
        )
        writer = (
            rows.write.format(table.format)
            .options(**table.options)
            .partitionBy(*table.partition_by)
        )
        writer.save(self._folder(name, segment))
        table.generations[segment] = generation
        return segment

    def _compact(self, name: str) -> None:
        table = self._tables[name]
        if table.is_keyed_by_folder:
            # Each key needs its own file, so compaction would not help.
            return
        generation = 0
        while (
            len(segments := table.of_generation(generation)) >= SEGMENTS_PER_GENERATION
        ):
            generation += 1
            self._write(
                name,
                self._resolve(name, segments).hint("rebalance", *table.partition_by),
                generation,
            )
            for segment in segments:
                del table.generations[segment]


class TableStore:
    """A store of published tables. Its location does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot. Use a single snapshot for consistent reads across tables."""
        return Snapshot(self.spark, self.location)

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest snapshot."""
        return self.snapshot().read(name)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Yield a transaction that commits when the block exits. Nothing is committed if the block raises."""
        transaction = Transaction(self.spark, self.location)
        yield transaction
        transaction.commit()

    def apply_once(
        self, batch_id: str, write: Callable[[Transaction], None]
    ) -> Snapshot:
        """Run ``write`` and commit, unless ``batch_id`` was already applied. Returns the snapshot in either case."""
        transaction = Transaction(self.spark, self.location)
        if batch_id in transaction.applied:
            log.info("Skipping %s, which %s already includes.", batch_id, self.location)
        else:
            write(transaction)
            transaction.applied.append(batch_id)
            transaction.commit()
        return transaction

    def apply_unseen(
        self,
        inputs: DataFrame,
        key: str,
        tracking_table: str,
        write: Callable[[DataFrame, Transaction], None],
    ) -> Snapshot:
        """Run ``write`` on the inputs, such as files or pages, whose ``key`` is not yet processed, and commit.

        Their keys are recorded in ``tracking_table`` in the same commit. The anti-join uses only the keys, so a
        few new inputs can be selected without shuffling the contents of those already processed.
        """
        transaction = Transaction(self.spark, self.location)
        if tracking_table in transaction:
            new_keys = checkpoint(
                inputs.select(key).join(
                    transaction.read(tracking_table), key, "left_anti"
                )
            )
            if new_keys.isEmpty():
                return transaction
            inputs = prefiltered_semi_join(inputs, new_keys, [key])
        keys = inputs.select(key).distinct()
        run_concurrently(
            lambda: write(inputs, transaction),
            lambda: transaction.append(tracking_table, keys),
        )
        transaction.commit()
        return transaction

    def publish(self, tables: Mapping[str, DataFrame]) -> Snapshot:
        """Overwrite the given tables in one atomic commit."""
        with self.transaction() as transaction:
            run_concurrently(
                *[
                    partial(transaction.replace, name, rows)
                    for name, rows in tables.items()
                ]
            )
        return transaction

    def superseded_folders(self) -> list[str]:
        """List directories orphaned by overwrites and failed jobs. They are safe to delete once all readers finish."""
        snapshot = self.snapshot()
        active_paths = {path for name in snapshot for path in snapshot.folders(name)}
        in_progress_prefix = f"{_SEGMENT}={snapshot.version + 1:010d}"
        paths = [
            f"{self.location}/{name}/{child}"
            for name in snapshot
            for child in Location(self.spark, f"{self.location}/{name}").names()
            if child.startswith(f"{_SEGMENT}=") and child < in_progress_prefix
        ]
        return [path for path in paths if path not in active_paths]
