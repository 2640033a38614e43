"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Documents with identical shingle sets form an equivalence class, represented by its smallest id. Classes that share
a prefix signature are candidates. Candidate pairs are never materialized: each signature is assigned to a leader,
the most typical class that has it, and the classes in a leader's group are verified against each other in tiles of
bounded size. Shingles are compared by 64-bit hash.
"""

from collections.abc import Callable, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    stack,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from docketry.llm.arrays import parent_indices, find_runs
from docketry.llm.corpus import documents, map_groups, checkpoint_and_cleanup
from docketry.llm.shingles import compute_set_signatures
from docketry.llm.signatures import PrefixScheme
from docketry.llm.words import utf8_buffers
from docketry.operators.components import connected_components
from docketry.operators.joins import SALT, with_salt, salted_join, with_group_aggregates

# When sizing the strips that make up a tile, a set with more shingles than this counts as multiple sets.
_ORDINARY_SHINGLES = 2048
_COLUMNS_PER_PRODUCT = 4096


class JaccardJoin:
    """Links rows of ``documents(docs)`` whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Words are split on whitespace, with A-Z lowercased. A shingle has ``shingle_words`` words, and a shorter text is a
    single shingle. Null, empty or blank texts never match. ``class_limits`` are the document frequencies above which
    shingles are combined into pair and triple signatures, and ``strip_size`` is half the number of sets per tile.
    Both affect performance only, never the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        threshold: float = 0.8,
        class_limits: Sequence[int] = (64, 4096),
        strip_size: int = 256,
    ):
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and a shingle needs a word."
            )
        self._scheme = PrefixScheme(
            Fraction(threshold).limit_denominator(10**6), tuple(class_limits)
        )
        sets = checkpoint_and_cleanup(
            compute_set_signatures(documents(docs), shingle_words, self._scheme)
        )
        self._sets = with_salt(
            sets.select("doc_id", "n_shingles", "linkable.*"), ["doc_id"]
        )
        class_columns = [
            first(name).alias(name)
            for name in ("n_shingles", "shared", "typicality", "signatures")
        ]
        self._classes = checkpoint_and_cleanup(
            self._sets.dropna(subset="digest")
            .groupBy("digest")
            .agg(
                F.min("doc_id").alias("node"),
                collect_set(SALT).alias("salts"),
                *class_columns,
            )
        )
        self._members = checkpoint_and_cleanup(
            _build_candidate_groups(self._classes, strip_size)
        )

    def components(self) -> DataFrame:
        """Return ``n_shingles``, ``component_id`` and ``class_id`` for each document.

        The ids are the smallest ``doc_id`` in the document's connected component and equivalence class. Work is
        linear in the size of a large near-duplicate cluster: each strip is first verified with just its leader, and
        then only classes outside the group's largest component are compared with the other strips.
        """
        is_leader = col("node") == col("leader")
        strips = when(is_leader, _strip_indices("strips")).otherwise(
            array(_own("strips"))
        )
        components = connected_components(
            self._verify(self._members.withColumn("tile", explode(strips)), _star_edges)
        )
        residual_tiles = _build_residual_tiles(
            self._members.filter(col("strips") > 1), components
        )
        if residual_tiles is not None:
            components = connected_components(
                self._verify(residual_tiles, _star_edges).union(components)
            )

        component = coalesce("component", "class_id").alias("component_id")
        return self._per_document(components).select(
            "doc_id", "n_shingles", component, "class_id"
        )

    def pairs(self) -> DataFrame:
        """Return each pair of similar classes once, as ``class_id`` and the smaller ``other_class_id``.

        Unlike ``components``, both the work and the output are quadratic in the size of a near-duplicate cluster.
        """
        strip = _own("strips")
        num_strips = col("strips")
        tiles = transform(
            _strip_indices("strips"),
            lambda other: greatest(strip, other) * num_strips + least(strip, other),
        )
        edges = self._verify(
            self._members.withColumn("tile", explode(tiles)), _all_edges
        )
        return edges.distinct().toDF("class_id", "other_class_id")

    def link_counts(self) -> DataFrame:
        """Return each document's ``class_id`` and ``n_links``, the number of other documents similar to it.

        Exact duplicates are counted by class size and never paired. Near-duplicates cost the same as in ``pairs``.
        """
        sizes = self._sets.dropna(subset="digest").groupBy("digest")
        sizes = checkpoint_and_cleanup(
            sizes.agg(F.min("doc_id").alias("other"), count("*").alias("copies")).drop(
                "digest"
            )
        )
        src = col("class_id")
        dst = col("other_class_id")
        edges = checkpoint_and_cleanup(self.pairs()).select(
            stack(lit(2), src, dst, dst, src).alias("node", "other")
        )
        neighbour_sizes = salted_join(
            edges, sizes, ["other"], spread_by=["node"]
        ).select("node", "copies")
        totals = (
            neighbour_sizes.union(sizes)
            .groupBy("node")
            .agg((F.sum("copies") - 1).alias("n_links"))
        )
        return self._per_document(totals).select(
            "doc_id", "class_id", zeroifnull("n_links").alias("n_links")
        )

    def _per_document(self, class_values: DataFrame) -> DataFrame:
        """Left join per-class values, keyed by the representative ``node``, onto documents and add ``class_id``."""
        labels = self._classes.select("digest", "node", "salts").join(
            class_values, "node", "left"
        )
        labelled = self._sets.join(
            labels.withColumn(SALT, explode("salts")), ["digest", SALT], "left"
        )
        return labelled.withColumn("class_id", coalesce("node", "doc_id"))

    def _verify(
        self, tiled: DataFrame, select_edges: Callable[[np.ndarray], tuple]
    ) -> DataFrame:
        """Return the (``node``, ``other``) edges that ``select_edges`` extracts from each tile's adjacency matrix."""
        scheme = self._scheme

        def find_edges(tile: pa.Table) -> dict:
            tile = tile.sort_by("node")
            nodes = tile["node"].to_numpy()
            sizes = tile["n_shingles"].to_numpy()
            src, dst = select_edges(
                scheme.is_similar(
                    _intersection_sizes(tile["shared"]), sizes, sizes[:, None]
                )
            )
            return {"node": nodes[src], "other": nodes[dst]}

        sets = tiled.select("leader", "tile", "node").join(
            self._classes.select("node", "n_shingles", "shared"), "node"
        )
        return map_groups(
            sets.groupBy("leader", "tile"), find_edges, "node long, other long"
        )


def _build_candidate_groups(classes: DataFrame, strip_size: int) -> DataFrame:
    """Group similar classes under a shared ``leader``, with each ``node``'s ``weight`` and the number of ``strips``."""
    size = col("n_shingles")
    signatures = with_group_aggregates(
        classes.select("node", size, "typicality", inline("signatures")),
        ["signature"],
        F.max(struct("typicality", "node"))["node"].alias("leader"),
        count("*").alias("signers"),
        F.min(size).alias("smallest"),
        F.max("reach").alias("widest"),
        spread_by=["node"],
    )
    is_candidate = (
        (col("signers") > 1)
        & (col("reach") >= col("smallest"))
        & (size <= col("widest"))
    )
    weight = ceil(size / _ORDINARY_SHINGLES).cast("decimal(12, 0)") / strip_size
    members = with_group_aggregates(
        signatures.filter(is_candidate)
        .select("leader", "node", weight.alias("weight"))
        .distinct(),
        ["leader"],
        count("*").alias("members"),
        ceil(F.sum("weight")).cast("long").alias("strips"),
        spread_by=["node"],
    )
    return members.filter(col("members") > 1).drop("members")


def _build_residual_tiles(
    members: DataFrame, components: DataFrame
) -> DataFrame | None:
    """Build tiles that compare the members outside a group's largest component with the whole group.

    Returns None if there are no such members.
    """
    if members.isEmpty():
        return None
    members = members.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    weights = members.groupBy("leader", "component").agg(
        F.sum("weight").alias("weight")
    )
    residual_groups = weights.groupBy("leader").agg(
        F.max(struct("weight", "component"))["component"].alias("largest"),
        ceil(F.sum("weight") - F.max("weight")).cast("long").alias("rows"),
    )
    residual_groups = checkpoint_and_cleanup(residual_groups.filter(col("rows") > 0))
    if residual_groups.isEmpty():
        return None
    column_tiles = transform(
        _strip_indices("rows"), lambda row: row * col("strips") + _own("strips")
    )
    row_tiles = transform(
        _strip_indices("strips"), lambda strip: _own("rows") * col("strips") + strip
    )
    tiles = when(col("component") == col("largest"), column_tiles).otherwise(
        array_union(column_tiles, row_tiles)
    )
    return salted_join(
        members, residual_groups, ["leader"], spread_by=["node"]
    ).withColumn("tile", explode(tiles))


def _own(num_strips_col: str) -> Column:
    return pmod(xxhash64("leader", "node"), num_strips_col)


def _strip_indices(num_strips_col: str) -> Column:
    return sequence(lit(0), col(num_strips_col) - 1)


def _intersection_sizes(sets: pa.ChunkedArray) -> np.ndarray:
    """Count the hashes shared by each pair of different sets, as the incidence matrix times its transpose."""
    data, offsets = utf8_buffers(sets.combine_chunks())
    hashes = data.view(np.uint64)
    order = np.argsort(hashes)
    _, frequencies = find_runs(hashes[order])
    rows = parent_indices(np.diff(offsets) // hashes.itemsize)[order][
        np.repeat(frequencies > 1, frequencies)
    ]
    blocks, columns = np.divmod(
        parent_indices(frequencies[frequencies > 1]), _COLUMNS_PER_PRODUCT
    )

    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    for start, size in zip(*find_runs(blocks)):
        incidence = np.zeros((len(sets), columns[start + size - 1] + 1), np.float32)
        incidence[rows[start : start + size], columns[start : start + size]] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def _all_edges(similar: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.nonzero(np.tril(similar, -1))


def _star_edges(similar: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each set to the lowest-indexed set in its connected component, excluding self-loops."""
    np.fill_diagonal(similar, True)
    labels = indices = np.arange(len(similar))
    while (
        labels != (min_labels := np.where(similar, labels, labels[:, None]).min(axis=1))
    ).any():
        labels = min_labels[min_labels]
    return indices[labels < indices], labels[labels < indices]
