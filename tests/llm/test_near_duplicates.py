"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from factorlake.llm import near_duplicates, queries, shingle_sets
from factorlake.llm.arrays import mix_hash64
from factorlake.llm.components import connected_components
from factorlake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from factorlake.llm.shingle_sets import compute_similarity_sketches
from factorlake.workspace import Workspace
from tests.builders import rows, table
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sample_rows,
    with_conflicting_columns,
    split_words,
)


def brute_force_near_duplicates(records, shingle_size):
    shingles = {}
    for doc_id, text in records:
        words = split_words(text, lower=True)
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for (a, left), (b, right) in combinations(shingles.items(), 2):
        if (
            left
            and right
            and 4 * max(len(left), len(right)) <= 5 * min(len(left), len(right))
        ):
            intersection_size = len(left & right)
            if 100 * intersection_size >= 80 * (
                len(left) + len(right) - intersection_size
            ):
                groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    return sorted(
        (doc_id, len(shingles[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    )


def perturb_text(text, edit_rate, seed):
    rng = random.Random(seed)
    return " ".join(
        f"edit{rng.randrange(2)}" if rng.random() < edit_rate else word
        for word in text.split()
    )


@pytest.mark.parametrize("size", [1, 5, 40, 3000])
def test_sketches_fill_all_slots_and_estimate_jaccard_similarity(size):
    n_pairs, subset_size = 60, max(4 * size // 5, 1)
    keys = mix_hash64(np.arange(n_pairs * size, dtype=np.uint64)).reshape(n_pairs, size)
    full_sketches, subset_sketches = (
        compute_similarity_sketches(
            keys[:, :n].ravel(), np.repeat(np.arange(n_pairs), n), n_pairs, 128
        )
        for n in (size, subset_size)
    )
    assert full_sketches.max() < np.iinfo(np.uint64).max
    agreement = (full_sketches == subset_sketches).mean(axis=1)
    assert agreement.mean() == pytest.approx(subset_size / size, abs=0.02)
    assert agreement.std() < 1.3 * np.sqrt(0.8 * 0.2 / 128)


def test_connected_components_on_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((200, n) for n in range(100, 120)),
        (7, 7),
        (300, 300),
        (100, 200),
    ]
    with Workspace(spark) as workspace:
        actual = rows(connected_components(table("a long, b long", edges), workspace))
    assert actual == [(n, 0) for n in range(1, 40)] + [
        (n, 100) for n in [*range(101, 120), 200]
    ]


def test_grouping_handles_edge_cases_transitive_matches_and_threshold_boundary():
    words = generate_text(1, 140).split()
    long_text = generate_text(2, 200_000)
    at_threshold = [" ".join(generate_text(3, 14).split()[:n]) for n in (14, 12)]
    below_threshold = [" ".join(generate_text(4, 103).split()[:n]) for n in (103, 83)]
    chain = [" ".join(words[n : n + 100]) for n in (40, 0, 20, 10, 30)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A  b",
        "a\nB",
        "É",
        "é",
        *at_threshold,
        *below_threshold,
        *chain,
    ]
    texts += [long_text, perturb_text(long_text, 0.01, 0), "x " * 6, "X " * 900]
    actual = rows(
        near_duplicate_groups(
            with_conflicting_columns(
                documents(texts), "digest", "kept", "root", "weight"
            )
        )
    )
    assert actual == brute_force_near_duplicates(enumerate(texts), 5)
    assert [
        actual[texts.index(text)][3] for text in at_threshold + below_threshold
    ] == [True, False, True, True]


def test_splitting_large_group_into_blocks_preserves_matches():
    base_text = generate_text(5, 60)
    texts = [perturb_text(base_text, 0.08, seed) for seed in range(150)] + [
        generate_text(6, 50)
    ] * 100
    expected = brute_force_near_duplicates(enumerate(texts), 2)
    assert 10 < sum(kept for *_, kept in expected) < 140
    assert (
        rows(
            near_duplicate_groups(
                documents(texts).repartition(5), SimilarityConfig(2, block_docs=8)
            )
        )
        == expected
    )


@pytest.fixture
def compared(monkeypatch):
    """Record the number of texts passed to each exact verification call."""
    counts = []
    original_verify = near_duplicates._verified

    def count_and_verify(tiles, similarity):
        counts.append(tiles.count())
        return original_verify(tiles, similarity)

    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify)
    return counts


def test_parity_bitmaps_prune_pages_differing_only_in_common_template_values(compared):
    rng = random.Random(0)
    template = generate_text(9, 160).split()
    pages = [
        [
            word + str(rng.randrange(12)) * (n % 8 == 3)
            for n, word in enumerate(template)
        ]
        for _ in range(700)
    ]
    texts = [
        " ".join(page)
        for page in [*pages, *(page[:90] + pages[-1][90:] for page in pages[:20])]
    ]
    expected = brute_force_near_duplicates(enumerate(texts), 2)
    assert 690 < sum(kept for *_, kept in expected) < 715
    assert (
        rows(near_duplicate_groups(documents(texts), SimilarityConfig(2, block_docs=8)))
        == expected
    )
    within_block_count, cross_block_count = compared
    assert cross_block_count < within_block_count


def test_parity_bitmap_pruning_keeps_pairs_at_threshold():
    key_sets = [
        range(8),
        range(10),
        range(100, 109),
        range(101, 110),
        range(200, 207),
        range(200, 209),
    ]
    keys = np.concatenate(key_sets).astype(np.uint64)
    sizes = np.array([len(key_set) for key_set in key_sets])
    bitmaps = shingle_sets.build_parity_bitmaps(
        keys, np.repeat(np.arange(6), sizes), np.full(6, 8192)
    ).data.reshape(6, -1)
    roots = shingle_sets.find_candidate_components(
        bitmaps, sizes, np.arange(6), np.arange(6), SimilarityConfig().ratio
    )
    assert roots.tolist() == [0, 0, 2, 2, 4, 5]


def test_distinct_templated_pages_need_few_cross_block_comparisons(compared):
    texts = [
        f"{generate_text(5, 124)} {generate_text(seed, 16 + seed % 24)}"
        for seed in range(10, 410)
    ]
    texts += [texts[0] + " more", texts[23] + " more"]
    expected = brute_force_near_duplicates(enumerate(texts), 5)
    assert sum(kept for *_, kept in expected) == 400
    assert (
        rows(near_duplicate_groups(documents(texts), SimilarityConfig(block_docs=8)))
        == expected
    )
    within_block_count, cross_block_count = compared
    assert cross_block_count < 2 * within_block_count


def test_unique_shingle_pruning_keeps_pairs_at_threshold(spark):
    def make_text(prefix, n_shared, unique_suffixes):
        return " ".join(
            [
                *(f"{prefix}{n}" for n in range(n_shared)),
                *(f"{prefix}{suffix}" for suffix in unique_suffixes),
            ]
        )

    # Jaccard similarity per pair: 8 / 10 (equal sizes), 8 / 10 (subset), 8 / 11, and 7 / 9 (subset).
    texts = [
        make_text("a", 8, "x"),
        make_text("a", 8, "y"),
        make_text("b", 8, ""),
        make_text("b", 8, "xy"),
    ]
    texts += [
        make_text("c", 8, "x"),
        make_text("c", 8, "yz"),
        make_text("d", 7, ""),
        make_text("d", 7, "xy"),
    ]
    members_df = documents(texts).selectExpr(
        "*",
        "0L AS hood",
        "binary(text) AS digest",
        "1D AS weight",
        "size(split(text, ' ')) AS n_shingles",
    )
    with Workspace(spark) as workspace:
        classified_df = near_duplicates._classify_and_prune_members(
            members_df, members_df, SimilarityConfig(1), workspace
        )
        open_ = near_duplicates._OPEN
        distant = near_duplicates._DISTANT
        assert rows(classified_df, "doc_id", "standing") == list(
            enumerate([*[open_] * 3, distant, open_, distant, open_])
        )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns():
    text = generate_text(7, 200)
    other_text = generate_text(8, 200)
    records = [
        (5, text),
        (2, text + " more"),
        (2, text + " more"),
        (None, text),
        (-1, other_text),
        (9, other_text),
        (3, None),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(table(DOCS_SCHEMA, records), "kept", "count").select(
            "kept", "text", "doc_id"
        )
    )
    assert deduplicated_df.columns == ["kept", "text", "doc_id"]
    assert rows(deduplicated_df, "doc_id", "kept") == [
        (None, "mine"),
        (-1, "mine"),
        (2, "mine"),
        (3, "mine"),
    ]


def test_empty_input_returns_no_rows():
    assert rows(drop_near_duplicates(documents([]))) == []


def test_query_matches_brute_force_on_sample_data(spark, sample):
    expected = brute_force_near_duplicates(
        sample_rows(sample, "documents", "doc_id", "text"), 2
    )
    assert rows(queries.near_duplicates(spark, sample)) == expected
