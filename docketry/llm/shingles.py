"""Build each document's set of word shingles, ordered by document frequency across the corpus."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

from docketry.llm.arrays import (
    HashLookup,
    distinct_per_row,
    mix_hashes,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    window_hashes,
)
from docketry.llm.corpus import CHUNK_BYTES, arrow_schema, map_groups, text_bytes
from docketry.llm.packets import (
    PACKET_SCHEMA,
    Layout,
    Shuffle,
    hash_to_group,
    estimate_num_groups,
)
from docketry.llm.signatures import PrefixScheme
from docketry.llm.words import Words

_COUNT_REQUEST_LAYOUT = Layout(
    key=np.uint32, count=np.uint32, block=np.uint32, rising=("block",)
)
_COUNT_RESPONSE_LAYOUT = Layout(key=np.uint64, count=np.int64)
_SIGNATURES_SCHEMA = """doc_id long, n_shingles long, linkable struct<
    digest: binary, shared: binary, typicality: double, signatures: array<struct<signature: long, reach: int>>>"""


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct ASCII-lowercased shingles, and the number of shingles per text.

    A text with fewer than ``shingle_words`` words yields one shingle, and a text with no words yields none.
    """
    words = Words(pc.ascii_lower(texts))
    padding = np.where(words.counts > 0, (shingle_words - words.counts).clip(0), 0)
    hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    lengths = words.counts + padding
    sizes = (lengths - shingle_words + 1).clip(0)
    return distinct_per_row(
        window_hashes(hashes, shingle_words)[
            concat_ranges(sizes_to_offsets(lengths)[:-1], sizes)
        ],
        sizes,
    )


def compute_set_signatures(
    docs: DataFrame, shingle_words: int, scheme: PrefixScheme
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``linkable``, which is null if too few shingles are shared to match.

    ``linkable`` holds the set's ``digest``, the shingles ``shared`` with other documents, its ``signatures``, and
    its ``typicality``, the mean log document frequency of its shingles.

    Documents are hash-partitioned into blocks by id. Each block requests the document frequency of each distinct
    shingle once, so even a very common shingle costs one record per block. Counts are keyed by truncated hashes,
    whose rare collisions only move a shingle later in the sort order.
    """
    corpus_bytes = text_bytes(docs)
    n_groups = estimate_num_groups(corpus_bytes)
    n_blocks = corpus_bytes // CHUNK_BYTES + 1
    blocks = docs.withColumn("block", pmod(xxhash64("doc_id"), n_blocks)).groupBy(
        "block"
    )
    request_shuffle = Shuffle(_COUNT_REQUEST_LAYOUT, n_groups)
    response_shuffle = Shuffle(_COUNT_RESPONSE_LAYOUT, n_blocks)

    def extract_shingles(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        shingles, sizes = shingle_sets(block["text"].combine_chunks(), shingle_words)
        keys = hash_to_group(shingles, n_groups).view(np.uint64) << np.uint64(
            32
        ) | shingles.astype(np.uint32)
        return shingles, sizes, keys

    def request_counts(block: pa.Table) -> dict:
        keys, counts = np.unique(extract_shingles(block)[2], return_counts=True)
        block_ids = np.full(len(keys), block["block"][0].as_py())
        return request_shuffle.send(
            (keys >> np.uint64(32)).view(np.int64), keys, counts, block_ids
        )

    def aggregate_counts(
        group_id: int, keys: np.ndarray, counts: np.ndarray, block_ids: np.ndarray
    ) -> dict:
        _, key_indices = np.unique(keys, return_inverse=True)
        totals = np.bincount(key_indices, counts)[key_indices]
        shared_indices = np.flatnonzero(totals > 1)
        return response_shuffle.send(
            block_ids[shared_indices],
            keys[shared_indices] | np.uint64(group_id << 32),
            totals[shared_indices],
        )

    schema = arrow_schema(_SIGNATURES_SCHEMA)

    def compute_block_signatures(block: pa.Table, responses: pa.Table) -> pa.Table:
        shingles, sizes, keys = extract_shingles(block)
        response_keys, totals = _COUNT_RESPONSE_LAYOUT.unpack(responses)
        doc_freqs = np.append(totals, 1)[
            HashLookup(mix_hashes(response_keys)).places(mix_hashes(keys))
        ]
        linkable = _build_linkable_structs(shingles, doc_freqs, sizes, scheme)
        return pa.table([block["doc_id"], sizes, linkable], schema.names).cast(schema)

    responses = request_shuffle.reduce(
        map_groups(blocks, request_counts, PACKET_SCHEMA),
        aggregate_counts,
        PACKET_SCHEMA,
    )
    return blocks.cogroup(response_shuffle.gather(responses)).applyInArrow(
        compute_block_signatures, _SIGNATURES_SCHEMA
    )


def _build_linkable_structs(
    shingles: np.ndarray, doc_freqs: np.ndarray, sizes: np.ndarray, scheme: PrefixScheme
) -> pa.Array:
    doc_indices = parent_indices(sizes)
    n_shared = np.bincount(doc_indices[doc_freqs > 1], minlength=len(sizes))
    is_linkable = (sizes > 0) & (n_shared >= scheme.least_overlap(sizes))
    offsets = sizes_to_offsets(sizes)
    digests = [
        xxhash.xxh3_128_digest(shingles[offsets[row] : offsets[row + 1]])
        for row in np.flatnonzero(is_linkable)
    ]

    shared_indices = np.flatnonzero((doc_freqs > 1) & is_linkable[doc_indices])
    shared_indices = shared_indices[
        np.lexsort((doc_freqs[shared_indices], doc_indices[shared_indices]))
    ]
    shingles, doc_freqs, n_shared, sizes = (
        shingles[shared_indices],
        doc_freqs[shared_indices],
        n_shared[is_linkable],
        sizes[is_linkable],
    )
    signature_rows, signatures, reaches = scheme.sign(
        shingles, doc_freqs, n_shared, sizes
    )
    signature_structs = pa.StructArray.from_arrays(
        [signatures.view(np.int64), reaches], ["signature", "reach"]
    )
    fields = {
        "digest": pa.array(digests, pa.binary()),
        "shared": pa.array(
            [
                part.tobytes()
                for part in np.split(shingles, sizes_to_offsets(n_shared))[1:-1]
            ],
            pa.binary(),
        ),
        "typicality": np.bincount(parent_indices(n_shared), np.log(doc_freqs)) / sizes,
        "signatures": pa.LargeListArray.from_arrays(
            np.searchsorted(signature_rows, np.arange(len(sizes) + 1)),
            signature_structs,
        ),
    }
    linkable_structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return linkable_structs.take(pa.array(is_linkable.cumsum() - 1, mask=~is_linkable))
