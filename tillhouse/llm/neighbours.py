"""Approximate nearest neighbour search using an inverted file (IVF) with adaptive dimension sampling.

A random rotation spreads each distance evenly across the dimensions, so the first d dimensions of
a pair estimate its distance. A hypothesis test prunes a candidate as soon as it is significantly
farther than the query's current k-th nearest neighbour (Gao and Long, 2023). Exact distances are
computed on the original vectors, only for candidates that pass every test.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import expand_counts, find_runs
from tillhouse.llm.parameters import load_parameters, save_parameters
from tillhouse.llm.stages import stored
from tillhouse.llm.tasks import Batches, map_column_batches
from tillhouse.operators.joins import lookup_join

_BLOCK_DIMENSIONS = 16
_SIGNIFICANCE = 2.1
_PAIRS_PER_BATCH = 1 << 18
_MAX_SAMPLE_VALUES = 1 << 22
_LEAST_CELL_ROWS = 1_024
_MOST_CELL_VALUES = 1 << 21
_NUM_TRIAL_QUERIES = 500
_K_MEANS_ITERATIONS = 8

# Rounding error in the rotation must not prune a candidate that ties with the bound.
_ROUNDING_TOLERANCE = 1e-12


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for valid vectors, deduplicated by id.

    Drops rows with a null id, and vectors that are null, are all zero, contain a null or non-finite
    component, or differ from the most common length. For duplicate ids, keeps the
    lexicographically smallest vector.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    valid_df = df.select(F.col("vec_id").cast("long"), "embedding").filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    dimensions = valid_df.agg(F.mode(F.size("embedding"), deterministic=True)).first()[
        0
    ]
    valid_df = valid_df.filter(F.size("embedding") == (dimensions or 0))
    return stored(valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding")))


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T


def _slices(count: int, pairs_per_row: int) -> Iterator[slice]:
    """Split ``count`` rows into slices whose pairwise computations fit in memory."""
    step = max(_PAIRS_PER_BATCH // max(pairs_per_row, 1), 1)
    return (slice(start, start + step) for start in range(0, count, step))


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = _slices(len(points), len(centroids))
    return np.concatenate(
        [_squared_distances(points[c], centroids).argmin(axis=1) for c in chunks]
    )


def _k_means(points: np.ndarray, count: int) -> np.ndarray:
    centroids = points[:count].copy()
    for _ in range(_K_MEANS_ITERATIONS):
        labels = _find_nearest_centroids(points, centroids)
        order = np.argsort(labels, kind="stable")
        starts, sizes = find_runs(labels[order])
        centroids = np.add.reduceat(points[order], starts) / sizes[:, None]
    return centroids


def _compute_probe_ranks(
    queries: np.ndarray, points: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return the sorted probe counts needed to reach each trial query's ten nearest neighbours."""
    list_ids = _find_nearest_centroids(points, centroids)
    ranks = [np.array([1])]
    for chunk in _slices(len(queries), len(points)):
        distances = _squared_distances(queries[chunk], points)
        nearest = np.argpartition(distances, min(10, len(points)) - 1, axis=1)[:, :10]
        list_ranks = (
            _squared_distances(queries[chunk], centroids)
            .argsort(axis=1)
            .argsort(axis=1)
        )
        ranks.append(
            1 + np.take_along_axis(list_ranks, list_ids[nearest], axis=1).ravel()
        )
    return np.sort(np.concatenate(ranks))


def rows_per_cell(num_vectors: int, num_lists: int, dimensions: int) -> int:
    """Return the target cell size: twice the average list size, if that fits in a task.

    Large cells are preferred because a query is replicated to every cell it probes.
    """
    return max(
        min(2 * num_vectors // num_lists, _MOST_CELL_VALUES // dimensions),
        _LEAST_CELL_ROWS,
    )


class ColumnBlocks:
    """Vectors from one inverted list, rotated and stored in blocks of dimensions."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray):
        self._ids = ids
        self._vectors = vectors
        self._rotation = rotation
        self._centre = vectors.mean(axis=0)
        self._blocks = self._rotated(vectors)

    def nearest(
        self, ids: np.ndarray, queries: np.ndarray, bounds: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield query ids, vector ids and distances for each query's top ``k`` within its bound."""
        for chunk in _slices(len(ids), len(self._ids)):
            query_idx, row_idx = self.survivors(queries[chunk], bounds[chunk], k)
            query_idx += chunk.start
            distances = np.empty(len(row_idx))
            for pairs in _slices(len(row_idx), queries.shape[1]):
                diffs = queries[query_idx[pairs]] - self._vectors[row_idx[pairs]]
                distances[pairs] = np.sqrt((diffs * diffs).sum(axis=1))
            valid = np.flatnonzero(
                (distances <= bounds[query_idx])
                & (ids[query_idx] != self._ids[row_idx])
            )
            order = valid[
                np.lexsort(
                    (self._ids[row_idx[valid]], distances[valid], query_idx[valid])
                )
            ]
            top_k = order[expand_counts(find_runs(query_idx[order])[1])[1] < k]
            yield ids[query_idx[top_k]], self._ids[row_idx[top_k]], distances[top_k]

    def survivors(
        self, queries: np.ndarray, bounds: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the (query, row) index pairs that remain after partial-distance pruning."""
        blocks = self._rotated(queries)
        dimensions = queries.shape[1]
        leading_dists = _squared_distances(blocks[0], self._blocks[0])
        limits = np.minimum(bounds**2, self._first_limits(queries, leading_dists, k))
        tolerance = _ROUNDING_TOLERANCE * (
            leading_dists.max(axis=1) + (blocks[0] ** 2).sum(axis=1)
        )

        def get_threshold(dims: int) -> np.ndarray:
            return (
                limits * dims / dimensions * (1 + _SIGNIFICANCE / math.sqrt(dims)) ** 2
                + tolerance
            )

        dims_seen = blocks[0].shape[1]
        query_idx, row_idx = np.nonzero(
            leading_dists <= get_threshold(dims_seen)[:, None]
        )
        partial_dists = leading_dists[query_idx, row_idx]
        for query_block, vector_block in zip(blocks[1:], self._blocks[1:]):
            diffs = query_block[query_idx] - vector_block[row_idx]
            partial_dists += np.einsum("ij,ij->i", diffs, diffs)
            dims_seen += query_block.shape[1]
            limit = (
                get_threshold(dims_seen)
                if dims_seen < dimensions
                else limits * (1 + _ROUNDING_TOLERANCE) + tolerance
            )
            passes = partial_dists <= limit[query_idx]
            query_idx = query_idx[passes]
            row_idx = row_idx[passes]
            partial_dists = partial_dists[passes]
        return query_idx, row_idx

    def _first_limits(
        self, queries: np.ndarray, leading_dists: np.ndarray, k: int
    ) -> np.ndarray:
        """Return a squared distance bound per query that covers ``k`` rows other than itself."""
        if len(self._ids) <= k:
            return np.full(len(queries), np.inf)
        candidates = np.argpartition(leading_dists, k, axis=1)[:, : k + 1].T
        return np.max(
            [((self._vectors[r] - queries) ** 2).sum(axis=1) for r in candidates],
            axis=0,
        )

    def _rotated(self, vectors: np.ndarray) -> list[np.ndarray]:
        rotated = (vectors - self._centre) @ self._rotation
        split_points = range(_BLOCK_DIMENSIONS, rotated.shape[1], _BLOCK_DIMENSIONS)
        return [
            np.ascontiguousarray(block)
            for block in np.hsplit(rotated, list(split_points))
        ]


def _scan_cells(batches: Batches, rotation: np.ndarray, k: int) -> Iterator[tuple]:
    """Buffer each cell's vectors, which must arrive first, then stream its queries against them."""
    current_cell, buffered, blocks = None, [], None
    for batch in batches:
        for start, count in zip(*find_runs(batch["turn"].to_numpy())):
            rows = batch.slice(start, count)
            cell, is_query = divmod(rows["turn"][0].as_py(), 2)
            ids = rows["vec_id"].to_numpy()
            vectors = _to_matrix(rows["embedding"])
            if cell != current_cell:
                current_cell, buffered, blocks = cell, [], None
            if not is_query:
                buffered.append((ids, vectors))
            elif buffered:
                blocks = blocks or ColumnBlocks(
                    *map(np.concatenate, zip(*buffered)), rotation
                )
                yield from blocks.nearest(ids, vectors, rows["bound"].to_numpy(), k)


def _select_probe_lists(
    distances: np.ndarray, count: int, sizes: np.ndarray, k: int
) -> list:
    """Select each query's ``count`` nearest lists, adding more until they cover ``k`` other rows."""
    order = distances.argsort()
    min_probes = 1 + (sizes[order].cumsum(axis=1) <= k).sum(axis=1)
    return [
        list_ids[:nprobe]
        for list_ids, nprobe in zip(order, np.maximum(min_probes, count))
    ]


def _assign_lists(
    vectors_df: DataFrame,
    centroids: np.ndarray,
    select_lists: Callable[[np.ndarray], Sequence],
) -> DataFrame:
    """Add a ``lists`` column by applying ``select_lists`` to each vector's centroid distances."""

    def assign(batches: Batches) -> Iterator[list]:
        for batch in batches:
            for chunk in _slices(batch.num_rows, len(centroids)):
                rows = batch[chunk]
                distances = _squared_distances(_to_matrix(rows["embedding"]), centroids)
                yield [*rows.columns, list(select_lists(distances))]

    embedding_type = vectors_df.schema["embedding"].dataType.simpleString()
    schema = f"vec_id long, embedding {embedding_type}, lists array<long>"
    return map_column_batches(vectors_df.select("vec_id", "embedding"), assign, schema)


def _select_top_k(df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index that groups vectors by nearest centroid and splits large lists into cells."""

    cells: DataFrame
    list_parts: DataFrame
    list_sizes: np.ndarray
    centroids: np.ndarray
    rotation: np.ndarray
    trial_ranks: np.ndarray

    @classmethod
    def build(
        cls,
        vectors_df: DataFrame,
        sample_rows: int = 50_000,
        cell_rows: int | None = None,
        seed: int = 0,
    ) -> VectorIndex:
        """Index the n vectors from :func:`filter_valid_vectors` in about sqrt(n) inverted lists.

        Centroids are fitted on at most ``sample_rows`` rows and four million values. Part of the
        sample is held out as trial queries to calibrate how many lists a search must probe. A cell
        holds up to about ``cell_rows`` vectors, which defaults to :func:`rows_per_cell`.
        """
        num_vectors, dimensions = vectors_df.agg(
            F.count("*"), F.max(F.size("embedding"))
        ).first()
        rng = np.random.default_rng(seed)
        dimensions = dimensions or 1
        sample = np.zeros((1, dimensions))
        if num_vectors:
            max_rows = max(min(sample_rows, _MAX_SAMPLE_VALUES // dimensions), 1)
            sample_key = F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(2**52)) / 2**52
            sampled = (
                vectors_df.filter(sample_key <= 1.2 * max_rows / num_vectors)
                .orderBy(sample_key)
                .limit(max_rows)
                .toArrow()
            )
            distinct = np.unique(
                _to_matrix(sampled["embedding"].combine_chunks()), axis=0
            )
            sample = rng.permutation(distinct)

        trial_queries, points = np.split(
            sample, [min(len(sample) // 4, _NUM_TRIAL_QUERIES)]
        )
        centroids = _k_means(
            points, max(min(math.isqrt(num_vectors), len(points) // 16), 1)
        )
        assigned_df = _assign_lists(
            vectors_df, centroids, partial(np.argmin, axis=1, keepdims=True)
        )
        assigned_df = stored(
            assigned_df.withColumn("list", F.col("lists")[0]).drop("lists")
        )
        counts_df = stored(assigned_df.groupBy("list").count())
        sizes = np.zeros(len(centroids), np.int64)
        # Safe to collect: one row per centroid.
        for list_id, size in counts_df.collect():
            sizes[list_id] = size
        cell_rows = cell_rows or rows_per_cell(num_vectors, len(centroids), dimensions)
        parts_df = counts_df.select(
            "list", F.ceil(F.col("count") / cell_rows).alias("parts")
        )
        cell = F.col("list") + len(centroids) * F.pmod(F.xxhash64("vec_id"), "parts")
        return cls(
            lookup_join(assigned_df, parts_df, "list").select(
                "list", cell.alias("cell"), "vec_id", "embedding"
            ),
            parts_df,
            sizes,
            centroids,
            np.linalg.qr(rng.normal(size=(dimensions, dimensions))).Q,
            _compute_probe_ranks(trial_queries, points, centroids),
        )

    def save(self, folder: str) -> None:
        """Write the index to a new folder, sorted so that a search can skip unprobed lists."""
        self.cells.orderBy("list", "cell").write.parquet(f"{folder}/cells")
        self.list_parts.write.parquet(f"{folder}/lists")
        arrays = {
            name: value
            for name, value in vars(self).items()
            if isinstance(value, np.ndarray)
        }
        save_parameters(self.cells.sparkSession, folder, **arrays)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> VectorIndex:
        arrays = load_parameters(spark, folder)
        cells_df, parts_df = (
            spark.read.parquet(f"{folder}/{name}") for name in ("cells", "lists")
        )
        return cls(cells_df, parts_df, **arrays)

    def probes_for(self, recall: float) -> int:
        """Return how many lists to probe for the target recall, estimated from the trial queries."""
        if recall >= 1:
            return len(self.centroids)
        return int(self.trial_ranks[int(recall * len(self.trial_ranks))])

    def search(
        self, queries_df: DataFrame, k: int = 10, recall: float = 0.98
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and Euclidean ``score`` for the top ``k`` matches.

        ``queries_df`` must come from :func:`filter_valid_vectors` and match the index's dimensions.
        Self-matches are excluded by id, and ties go to the smaller id. A query gets fewer than ``k``
        rows only if the index has no more. One cell of its nearest list is scanned first to get a
        distance bound for pruning candidates in all other probed cells. Each scan shuffles only
        its own cells.
        """
        select_lists = partial(
            _select_probe_lists,
            count=self.probes_for(recall),
            sizes=self.list_sizes,
            k=k,
        )
        routed_df = stored(_assign_lists(queries_df, self.centroids, select_lists))
        # Safe to collect: at most one row per centroid.
        probed_lists = dict(
            routed_df.select(F.posexplode("lists")).groupBy("col").min("pos").collect()
        )
        nearest_lists = [
            list_id for list_id, min_rank in probed_lists.items() if min_rank == 0
        ]
        initial_probes_df = routed_df.withColumns(
            {"cell": F.col("lists")[0], "bound": F.lit(math.inf)}
        )
        initial_matches_df = stored(
            self._scan(F.col("cell").isin(nearest_lists), initial_probes_df, k)
        )

        bound = F.when(F.count("*") >= k, F.max("score")).alias("bound")
        bounds_df = initial_matches_df.groupBy(F.col("query_id").alias("vec_id")).agg(
            bound
        )
        probes_df = routed_df.join(bounds_df, "vec_id", "left").fillna(
            math.inf, ["bound"]
        )
        probes_df = probes_df.select(
            "*", F.posexplode("lists").alias("place", "list")
        ).drop("lists")
        remaining_probes_df = (
            probes_df.join(self.list_parts, "list")
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .filter("place > 0 OR part > 0")
            .withColumn("cell", F.col("list") + len(self.centroids) * F.col("part"))
        )
        remaining_matches_df = self._scan(
            F.col("list").isin(list(probed_lists)), remaining_probes_df, k
        )
        return _select_top_k(initial_matches_df.unionByName(remaining_matches_df), k)

    def _scan(self, cell_filter: Column, probes_df: DataFrame, k: int) -> DataFrame:
        vectors_df = self.cells.filter(cell_filter)
        vectors_df = vectors_df.withColumns(
            {"turn": 2 * F.col("cell"), "bound": F.lit(0.0)}
        )
        columns = ["cell", "turn", "vec_id", "embedding", "bound"]
        queries_df = probes_df.withColumn("turn", 2 * F.col("cell") + 1).select(columns)
        return map_column_batches(
            vectors_df.select(columns)
            .union(queries_df)
            .repartition("cell")
            .sortWithinPartitions("turn"),
            partial(_scan_cells, rotation=self.rotation, k=k),
            "query_id long, vec_id long, score double",
        )
