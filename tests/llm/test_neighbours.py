"""Tests for nearest neighbour search against a brute-force baseline."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import collect_rows
from tests.llm.corpora import EMBEDDINGS_SCHEMA, make_df
from tillhouse.llm import jobs
from tillhouse.llm.neighbours import (
    ColumnBlocks,
    VectorIndex,
    rows_per_cell,
    filter_valid_vectors,
)


def compute_recall(results, vectors, query_ids):
    """Return recall@10, asserting that ranks and scores are valid. Vector IDs are row indices."""
    hits = 0
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        true_neighbours = [
            row for row in np.argsort(distances, kind="stable") if row != query_id
        ][:10]
        retrieved = sorted(row[1:] for row in results if row.query_id == query_id)
        assert [rank for rank, _, _ in retrieved] == list(range(1, 11))
        assert [score for *_, score in retrieved] == pytest.approx(
            sorted(distances[[r[1] for r in retrieved]])
        )
        hits += len({vec_id for _, vec_id, _ in retrieved} & set(true_neighbours))
    return hits / len(query_ids) / 10


def search(spark, rows, query_filter="true", **index_options):
    vectors_df = filter_valid_vectors(make_df(spark, rows, EMBEDDINGS_SCHEMA))
    index = VectorIndex.build(vectors_df, **index_options)
    return index, index.search(vectors_df.filter(query_filter)).collect()


def test_recall_on_generated_embeddings(spark, corpus_folder):
    rows = (
        jobs.read_table(spark, corpus_folder, "embeddings").orderBy("vec_id").collect()
    )
    vectors = np.array([row.embedding for row in rows])
    results = jobs.nearest_neighbours(spark, corpus_folder).collect()
    assert compute_recall(results, vectors, range(0, len(rows), 100)) >= 0.9


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize("spread, share_probed", [(0, 1.0), (5, 0.25)])
def test_recall_when_one_third_of_vectors_are_identical(spark, spread, share_probed):
    rng = np.random.default_rng(1)
    centres = spread * rng.normal(size=(40, 50))
    vectors = (rng.choice(centres, 4_000) + rng.normal(size=(4_000, 50))).astype(
        np.float32
    )
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    index, results = search(
        spark, rows, "vec_id % 20 = 0", sample_rows=2_500, cell_rows=100
    )
    assert compute_recall(results, vectors.astype(float), range(0, 4_000, 20)) >= 0.95
    assert [row.vec_id for row in sorted(results) if row.query_id == 60] == list(
        range(0, 30, 3)
    )
    assert index.probes_for(0.98) <= share_probed * len(index.centroids)
    assert (
        max(row["count"] for row in index.cells.groupBy("cell").count().collect()) < 200
    )


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [-math.inf, 1],
        [1, 1, 1],
    ]
    rows = [(1, [1, 0]), (3, [4, 4]), (3, [4, 4]), (2, [4, -4]), (None, [1, 1])]
    _, results = search(spark, [*rows, *enumerate(invalid_vectors, 10)])
    assert sorted(map(tuple, results)) == [
        (1, 1, 2, 5.0),
        (1, 2, 3, 5.0),
        (2, 1, 1, 5.0),
        (2, 2, 3, 8.0),
        (3, 1, 1, 5.0),
        (3, 2, 2, 8.0),
    ]


def test_query_in_small_isolated_cluster_returns_ten_neighbours(spark):
    rng = np.random.default_rng(2)
    centres = np.repeat(1000 * rng.normal(size=(12, 4)), [30] * 10 + [2, 3], axis=0)
    _, results = search(
        spark, list(enumerate((centres + rng.normal(size=(305, 4))).tolist()))
    )
    assert len(results) == 3_050


@pytest.mark.parametrize("k, recall", [(10, 0.0), (80, 0.98), (400, 0.98)])
def test_probes_more_inverted_lists_until_enough_candidates(spark, k, recall):
    rng = np.random.default_rng(2)
    centres = np.repeat(1000 * rng.normal(size=(30, 4)), [24] * 10 + [3] * 20, axis=0)
    rows = list(enumerate((centres + rng.normal(size=(300, 4))).tolist()))
    vectors_df = filter_valid_vectors(make_df(spark, rows, EMBEDDINGS_SCHEMA))
    result_df = VectorIndex.build(vectors_df).search(vectors_df, k, recall)
    assert collect_rows(result_df.groupBy("query_id").count(), "count") == {
        (min(k, 299),): 300
    }


def test_partial_distance_pruning_keeps_only_near_candidates():
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1_000, 128))
    vectors[:10] = vectors[0] + 0.1 * rng.normal(size=(10, 128))
    blocks = ColumnBlocks(
        np.arange(1_000), vectors, np.linalg.qr(rng.normal(size=(128, 128))).Q
    )
    _, candidate_rows = blocks.survivors(vectors[:1], np.array([3.0]), k=10)
    assert candidate_rows.tolist() == list(range(10))


def test_cell_size_scales_with_list_size_up_to_task_limit():
    sizes = [rows_per_cell(total, 3_000, 64) for total in (0, 10**6, 6 * 10**6, 10**12)]
    assert sizes == [1_024, 1_024, 4_000, 32_768]


@pytest.fixture(scope="module")
def clustered(spark):
    """Return vectors in 12 well-separated clusters of 40 consecutive IDs, and their index."""
    rng = np.random.default_rng(4)
    centres = np.repeat(1000 * rng.normal(size=(12, 8)), 40, axis=0)
    rows = list(enumerate((centres + rng.normal(size=centres.shape)).tolist()))
    vectors_df = filter_valid_vectors(make_df(spark, rows, EMBEDDINGS_SCHEMA))
    return vectors_df, VectorIndex.build(vectors_df, cell_rows=15)


def test_search_does_not_read_vectors_in_distant_lists(clustered):
    vectors_df, index = clustered
    query_df = vectors_df.filter("vec_id = 0")
    farthest_list = np.linalg.norm(
        index.centroids - query_df.first().embedding, axis=1
    ).argmax()
    raise_on_read = F.when(
        F.col("list") == int(farthest_list), F.raise_error("a far vector was read")
    )
    cells_df = index.cells.withColumn(
        "embedding", raise_on_read.otherwise(F.col("embedding"))
    )
    results = replace(index, cells=cells_df).search(query_df).collect()
    assert len(results) == 10 and all(0 < row.vec_id < 40 for row in results)


def test_saved_index_returns_same_neighbours(spark, clustered, tmp_path):
    vectors_df, index = clustered
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    index.save(str(tmp_path))
    results = collect_rows(VectorIndex.load(spark, str(tmp_path)).search(queries_df))
    assert results.total() == 100 and results == collect_rows(index.search(queries_df))
