"""Tests for SimHash near-duplicate grouping against a brute-force all-pairs reference."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64

from tests.comparison import collect_rows
from tests.llm.corpora import (
    mutate_text,
    make_df,
    generate_edge_case_documents,
    generate_text,
)
from tillhouse.llm.simhash import (
    NearDuplicateGroups,
    build_cell_masks,
    find_close_pairs,
    finer_masks,
    fingerprint,
)


def compute_reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxh64(" ".join(shingle).encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def compute_reference_components(rows, distance):
    fingerprints = [compute_reference_fingerprint(row[1]) for row in rows]
    groups = {fp: {fp} for fp in fingerprints}
    for left, right in combinations(groups, 2):
        if (left ^ right).bit_count() <= distance:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))

    def get_min_doc_id(fp):
        ids = (
            row[0] for row, row_fp in zip(rows, fingerprints) if row_fp in groups[fp]
        )
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    return Counter(
        (row[0], f"{row_fp:016x}", get_min_doc_id(row_fp))
        for row, row_fp in zip(rows, fingerprints)
    )


def add_chained_near_duplicates(rows):
    """Append texts that each mutate an earlier one, so groups form chains rather than cliques."""
    rng = random.Random(3)
    texts = [generate_text(rng, 500)]
    for _ in range(120):
        texts.append(mutate_text(rng, rng.choice(texts)))
    return rows + [(5000 - i, text) for i, text in enumerate(texts)]


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize(
    "distance, cell_size", [(3, 1024), (3, 8), (5, 1024), (0, 1024)]
)
def test_components_match_all_pairs_reference(spark, distance, cell_size):
    rows = add_chained_near_duplicates(generate_edge_case_documents())
    components_df = NearDuplicateGroups(
        make_df(spark, rows), distance=distance, cell_size=cell_size
    ).components()
    assert collect_rows(components_df) == compute_reference_components(rows, distance)


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    rng = random.Random(4)
    a, b, c = (generate_text(rng, 80) for _ in range(3))
    rows = [
        (7, a),
        (2, a.upper()),
        (None, a),
        (4, b),
        (4, b),
        (None, c),
        (9, None),
        (8, " "),
    ]
    docs_df = make_df(spark, rows)
    deduplicated_df = NearDuplicateGroups(docs_df).deduplicated()
    assert collect_rows(deduplicated_df, "doc_id", "text") == Counter(
        [(2, a.upper()), (4, b), (None, c), (8, " ")]
    )
    assert collect_rows(deduplicated_df) <= collect_rows(docs_df)


def test_fingerprint_matches_reference_across_shingle_batches():
    text = "one two " * 33_000 + generate_text(random.Random(1), 3_000)
    assert fingerprint(text.encode()) % 2**64 == compute_reference_fingerprint(text)


@pytest.mark.parametrize("distance", range(8))
def test_at_least_one_cell_mask_excludes_all_differing_bytes(distance):
    for byte_positions in combinations(range(8), distance):
        difference = sum(0xFF << 8 * pos for pos in byte_positions)
        assert any(mask & difference == 0 for mask in build_cell_masks(distance))


def test_at_least_one_finer_mask_excludes_all_differing_bits():
    mask = build_cell_masks(3)[-1]
    refined_masks = finer_masks(~mask, 3)
    for bits in combinations([1 << bit for bit in range(64) if not mask >> bit & 1], 3):
        assert any(refined_mask & sum(bits) == 0 for refined_mask in refined_masks)


def test_candidate_pairs_are_verified_by_hamming_distance():
    fingerprints = np.array([0, 0x010101, 0xFF << 40, 0x01010101 << 24])
    left, right = find_close_pairs(np.zeros(4, int), fingerprints, 3)
    assert (left.tolist(), right.tolist()) == ([1], [0])
