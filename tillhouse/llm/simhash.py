"""Near-duplicate detection using 64-bit SimHash fingerprints (Charikar, 2002).

Fingerprints within Hamming distance d match in at least 8 - d byte positions. An inverted index
from (position, byte) to fingerprints counts the matching bytes of each pair; candidate pairs that
reach this threshold are verified by their exact Hamming distance.

A global index would have only 2,048 posting lists, making the count quadratic. The index is
therefore built per *cell*: a bucket of fingerprints that match at certain positions, chosen so that
every near-duplicate pair shares at least one cell. Oversized cells are split recursively on their
varying bits, without losing any matches.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched, combinations, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillhouse.llm.arrays import expand_counts, find_runs
from tillhouse.llm.documents import (
    DOC_KEY,
    MAX_DOC_ORDER,
    pack_rows,
    build_key_columns,
    encode_utf8,
)
from tillhouse.llm.stages import checkpoint_stage, stored
from tillhouse.llm.tasks import (
    Batches,
    map_column_batches,
    make_scalar_udf,
    rebatch_by_key,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import lookup_join

_SEED = 42
_SHINGLES_PER_BATCH = (1 << 16) - 1
_ROWS_PER_BATCH = 50_000
_PAIRS_PER_BATCH = 200_000


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Return the SimHash as a signed int64: the bits set in over half of the shingle hashes."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[start:] for start in range(width))))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for hashes in batched(
        map(xxh64_intdigest, shingles, repeat(_SEED)), _SHINGLES_PER_BATCH
    ):
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def _to_signed_int64(mask: int) -> int:
    return (mask + 2**63) % 2**64 - 2**63


def build_cell_masks(distance: int) -> list[int]:
    """Return byte-aligned masks such that any ``distance`` bytes fall outside at least one mask."""
    if not 0 <= distance < 8:
        raise ValueError("close fingerprints must be sure to share a byte")
    byte_sets = combinations(range(8), 8 - distance)
    if distance == 3:
        # Use the 14 affine planes of the binary cube: any three byte positions lie in one plane,
        # so its complement contains none of them.
        byte_sets = (p for p in combinations(range(8), 4) if p[0] ^ p[1] == p[2] ^ p[3])
    return [
        _to_signed_int64(sum(0xFF << 8 * pos for pos in positions))
        for positions in byte_sets
    ]


def finer_masks(varying: int, distance: int) -> list[int]:
    """Return masks that split a cell whose fingerprints differ only in the ``varying`` bits.

    The bits are assigned round-robin to ``distance + 1`` parts, so a near-duplicate pair must match
    on at least one part.
    """
    bits = [1 << bit for bit in range(64) if varying >> bit & 1]
    return [
        _to_signed_int64(~varying | sum(bits[part :: distance + 1]))
        for part in range(distance + 1)
    ]


def find_close_pairs(
    cells: np.ndarray, hashes: np.ndarray, distance: int
) -> tuple[np.ndarray, ...]:
    """Return the indices of fingerprint pairs in the same cell and within Hamming ``distance``."""
    byte_columns = np.ascontiguousarray(hashes).view(np.uint8).reshape(-1, 8).T
    candidates = []
    for values in byte_columns:
        index_keys = cells * 256 + values
        postings = np.argsort(index_keys, kind="stable")
        _, ranks = expand_counts(find_runs(index_keys[postings])[1])
        positions, offsets = expand_counts(ranks)
        candidates.append(
            postings[positions] * len(hashes) + postings[positions - offsets - 1]
        )
    pairs, shared_bytes = np.unique(np.concatenate(candidates), return_counts=True)
    left, right = np.divmod(pairs[shared_bytes >= 8 - distance], len(hashes))
    is_match = (
        np.bitwise_count((hashes[left] ^ hashes[right]).view(np.uint64)) <= distance
    )
    return left[is_match], right[is_match]


def _to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge set that links each node to the smallest node in its component."""
    nodes, edges = np.unique([src, dst], return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (roots[edges[0]] != roots[edges[1]]).any():
        np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    is_child = roots != np.arange(len(nodes))
    return nodes[is_child], nodes[roots[is_child]]


def _link_cells(
    batches: Batches, distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for table in rebatch_by_key(batches, "cell", _ROWS_PER_BATCH):
        hashes, (starts, sizes) = table["print"].to_numpy(), find_runs(
            table["cell"].to_numpy()
        )
        starts = starts[sizes > 1]
        sizes = sizes[sizes > 1]
        for first, count in zip(
            *find_runs(np.cumsum(sizes * sizes // 2) // _PAIRS_PER_BATCH)
        ):
            cells, offsets = expand_counts(sizes[first : first + count])
            members = hashes[starts[first + cells] + offsets]
            left, right = find_close_pairs(cells, members, distance)
            yield _to_star_edges(members[left], members[right])


def _build_edges(hashes: DataFrame, distance: int, cell_size: int) -> DataFrame:
    """Return edges (``one``, ``other``) spanning each near-duplicate group in ``hashes``.

    The input fingerprints must be distinct.
    """
    refine_udf = make_scalar_udf(
        hashes.sparkSession, partial(finer_masks, distance=distance), "array<long>"
    )
    cell_key = F.xxhash64("mask", F.col("print").bitwiseAND(F.col("mask")))
    members = hashes.withColumn(
        "mask", F.explode(F.lit(build_cell_masks(distance)).cast("array<long>"))
    )
    finalized = []
    while True:
        members = members.withColumn("cell", cell_key)
        varying = F.bit_or("print").bitwiseXOR(F.bit_and("print")).alias("varying")
        cell_stats = members.groupBy("cell").agg(F.count("*").alias("size"), varying)
        # A cell above this size has at least one varying bit per part, so the loop terminates.
        oversized = stored(
            cell_stats.filter(F.col("size") > max(cell_size, 2**distance))
        )
        if oversized.isEmpty():
            break
        finalized.append(lookup_join(members, oversized, "cell", "left_anti"))
        masks = oversized.select(
            "cell", F.explode(refine_udf("varying")).alias("finer")
        )
        subcells = lookup_join(members, masks, "cell").select(
            "print", F.col("finer").alias("mask")
        )
        members = stored(subcells.distinct())

    cells = union_by_name([*finalized, members]).select("cell", "print")
    return map_column_batches(
        cells.repartition("cell").sortWithinPartitions("cell"),
        partial(_link_cells, distance=distance),
        "one long, other long",
    )


class NearDuplicateGroups:
    """Near-duplicate groups in ``docs``, defined as connected components of similar fingerprints.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle is treated
    as a single shingle. Null text and text without words have fingerprint zero and are matched like
    any other. IDs may be null or duplicated, since grouping depends only on the text. ``cell_size``
    limits the fingerprints per cell; it affects performance but never the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 3,
        distance: int = 3,
        cell_size: int = 1_024,
    ):
        spark, self._docs = docs.sparkSession, docs
        simhash_udf = make_scalar_udf(
            spark, partial(fingerprint, shingle_words=shingle_words), "long"
        )
        self._rows = stored(
            docs.select(
                "doc_id",
                *build_key_columns(),
                simhash_udf(encode_utf8()).alias("print"),
            )
        )
        self._leaders = checkpoint_stage(
            spark, lambda: self._find_leaders(distance, cell_size)
        )

    def components(self) -> DataFrame:
        """Return ``doc_id``, the hex ``fingerprint`` and ``component_id`` for every row.

        ``component_id`` is the smallest ID in the group, or null if all of its IDs are null.
        """
        return lookup_join(self._rows, self._leaders, "print").select(
            "doc_id",
            F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
            F.nullif("leader.doc_order", F.lit(MAX_DOC_ORDER)).alias("component_id"),
        )

    def deduplicated(self) -> DataFrame:
        """Return one unmodified row per group, choosing a row with the smallest ID."""
        canonical_keys = stored(self._leaders.select("leader.*").distinct())
        return (
            pack_rows(self._docs)
            .dropDuplicates(DOC_KEY)
            .join(canonical_keys, DOC_KEY, "left_semi")
            .select("row.*")
        )

    def _find_leaders(self, distance: int, cell_size: int) -> DataFrame:
        """Map each distinct fingerprint to the minimum document key in its group."""
        hashes = stored(
            self._rows.groupBy("print").agg(F.min(F.struct(*DOC_KEY)).alias("least"))
        )
        edges = _build_edges(hashes.select("print"), distance, cell_size)
        roots = connected_components(edges, "one", "other").withColumnRenamed(
            "node", "print"
        )
        with_roots = hashes.join(roots, "print", "left")
        with_roots = stored(with_roots.withColumn("root", F.coalesce("root", "print")))
        canonical_keys = with_roots.groupBy("root").agg(F.min("least").alias("leader"))
        return lookup_join(with_roots, canonical_keys, "root").select("print", "leader")
