"""Shuffle small numeric records, one per word of a corpus, without the overhead of a Spark row per record.

Each task packs its records for a group into a single row of compressed columns, called a packet. Spark shuffles
the packets, and each group is processed as a whole by vectorized code. Callers derive the number of groups from
the input size and pre-aggregate or salt repeated keys so that every group fits in memory.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import pmod, xxhash64

from docketry.llm.arrays import batch_slices, find_runs
from docketry.llm.corpus import map_groups
from docketry.operators.joins import get_shuffle_partitions

PACKET_SCHEMA = "group long, records long, packet array<binary>"
_PACKET_ARROW_SCHEMA = pa.schema(
    {"group": pa.int64(), "records": pa.int64(), "packet": pa.list_(pa.binary())}
)
FAN_OUT = 1 << 13
RECORDS_PER_GROUP = 1 << 20
# Low estimate for prose, used to size groups before counting words. The true word count is below 3x the estimate.
BYTES_PER_WORD = 6


def estimate_num_groups(text_bytes: int) -> int:
    """Estimate the number of groups needed for one record per word of a corpus."""
    return text_bytes // (BYTES_PER_WORD * RECORDS_PER_GROUP) + 1


def hash_to_group(hashes: np.ndarray, groups: int) -> np.ndarray:
    """Range-partition hashes into groups by their upper 32 bits. The lower 32 bits distinguish keys within a group."""
    return ((hashes >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).view(
        np.int64
    )


class Layout:
    """Record schema mapping column names to NumPy dtypes. Columns listed in ``rising`` are delta-encoded."""

    def __init__(self, rising: tuple[str, ...] = (), **columns: type):
        self._rising, self._columns = rising, columns

    def with_address(self) -> "Layout":
        """Return this layout with a trailing ``address`` column for the destination group id."""
        return Layout(self._rising, **self._columns, address=np.uint32)

    def pack(self, groups: np.ndarray, *columns: np.ndarray) -> dict:
        """Pack records by group into ``PACKET_SCHEMA`` columns, preserving record order within each packet."""
        order = np.argsort(
            groups.astype(np.min_scalar_type(groups.max(initial=0))), kind="stable"
        )
        starts, sizes = find_runs(groups := groups[order])
        compress = zstandard.ZstdCompressor(level=1).compress
        packets = [[] for _ in starts]
        for column, (name, dtype) in zip(columns, self._columns.items(), strict=True):
            encoded = values = column.astype(dtype, copy=False)[order]
            if name in self._rising:
                encoded = np.diff(values, prepend=dtype(0))
                encoded[starts] = values[starts]
            for packet, start, size in zip(packets, starts.tolist(), sizes.tolist()):
                packet.append(compress(encoded[start : start + size].tobytes()))
        return {"group": groups[starts], "records": sizes, "packet": packets}

    def unpack(self, packets: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
        """Decode packets into one array per record column."""
        decompress = zstandard.ZstdDecompressor().decompress
        column_chunks = [[np.empty(0, dtype)] for dtype in self._columns.values()]
        for packet in packets["packet"].to_pylist():
            for compressed, chunks, (name, dtype) in zip(
                packet, column_chunks, self._columns.items()
            ):
                values = np.frombuffer(decompress(compressed), dtype)
                chunks.append(
                    values.cumsum(dtype=dtype) if name in self._rising else values
                )
        return [np.concatenate(chunks) for chunks in column_chunks]


class Shuffle:
    """Shuffle records of one layout into a fixed number of groups.

    A chunk that targeted millions of groups at once would produce single-record packets, so each stage has at most
    ``FAN_OUT`` destinations. Above that limit, records are first routed to ranges of groups and repacked there.
    """

    def __init__(self, layout: Layout, groups: int):
        self._layout = layout
        self._groups = groups
        self._fan_out = FAN_OUT
        self._widest = 1
        while self._widest * FAN_OUT < groups:
            self._widest *= FAN_OUT

    def send(self, groups: np.ndarray, *columns: np.ndarray) -> dict:
        """Pack records into ``PACKET_SCHEMA`` columns, given the destination group of each."""
        return self._pack(self._widest, *columns, groups)

    def gather(self, packets: DataFrame) -> GroupedData:
        """Route the output of ``send`` and return packets in the original layout, grouped by destination."""
        range_width = self._widest
        while range_width > 1:
            # Salting spreads each range over its share of the tasks. Sorting keeps packets deterministic on retries.
            salt = xxhash64("packet")
            num_salts = (
                4
                * get_shuffle_partitions(packets.sparkSession)
                * range_width
                // self._groups
                + 1
            )
            partitioned = packets.repartition(
                "group", pmod(salt, num_salts)
            ).sortWithinPartitions("group", salt)
            range_width //= self._fan_out
            packets = partitioned.mapInArrow(
                partial(self._repack, range_width), PACKET_SCHEMA
            )
        return packets.groupBy("group")

    def reduce(
        self, packets: DataFrame, func: Callable[..., dict], schema: str
    ) -> DataFrame:
        """Call ``func(group_id, *columns)`` for each group. It must return a dict of columns matching ``schema``."""
        unpack = self._layout.unpack
        return map_groups(
            self.gather(packets),
            lambda table: func(table["group"][0].as_py(), *unpack(table)),
            schema,
        )

    def _pack(self, range_width: int, *columns_with_group: np.ndarray) -> dict:
        if range_width == 1:
            return self._layout.pack(columns_with_group[-1], *columns_with_group[:-1])
        return self._layout.with_address().pack(
            columns_with_group[-1] // range_width, *columns_with_group
        )

    def _repack(
        self, range_width: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_packets(batches):
            yield pa.RecordBatch.from_pydict(
                self._pack(range_width, *self._layout.with_address().unpack(batch)),
                _PACKET_ARROW_SCHEMA,
            )


def _rebatch_packets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split packet batches into slices of roughly ``RECORDS_PER_GROUP`` records."""
    for batch in batches:
        for batch_slice in batch_slices(batch["records"].to_numpy(), RECORDS_PER_GROUP):
            yield batch[batch_slice]


_VECTOR_ENTRY_LAYOUT = Layout(place=np.int32, value=np.float64, rising=("place",))
_ENTRIES_PER_GROUP = 1 << 12


def vector_to_packets(vector: np.ndarray) -> pa.RecordBatch:
    """Pack the nonzero entries of a task's vector for ``sum_vectors``."""
    indices = np.flatnonzero(vector)
    return pa.RecordBatch.from_pydict(
        _VECTOR_ENTRY_LAYOUT.pack(
            indices // _ENTRIES_PER_GROUP, indices, vector[indices]
        ),
        _PACKET_ARROW_SCHEMA,
    )


def sum_vectors(packets: DataFrame, size: int) -> np.ndarray:
    """Sum the tasks' fixed-size vectors. Executors aggregate slices incrementally; only the total is collected."""

    def sum_partition(batches):
        total = np.zeros(size)
        for batch in _rebatch_packets(batches):
            np.add.at(total, *_VECTOR_ENTRY_LAYOUT.unpack(batch))
        yield vector_to_packets(total)

    indices, values = _VECTOR_ENTRY_LAYOUT.unpack(
        packets.repartition("group").mapInArrow(sum_partition, PACKET_SCHEMA).toArrow()
    )
    return np.bincount(indices, values, size).astype(np.float64)
