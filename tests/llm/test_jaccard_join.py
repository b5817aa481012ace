"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from pulsemart.llm import queries, sql
from pulsemart.llm.arrays import sizes_to_offsets
from pulsemart.llm.components import connected_components
from pulsemart.llm.jaccard_join import (
    find_near_duplicate_groups,
    remove_near_duplicates,
)
from pulsemart.llm.prefix_signatures import encode_frequency_class, prefix_signatures
from tests.llm.support import (
    mutate_text,
    create_documents_df,
    run_duckdb_query,
    make_document_rows,
    generate_text,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows


def make_near_duplicate_rows() -> list[tuple]:
    """Build exact duplicates, near-duplicates around the thresholds, an edit chain and a long text."""
    base_text = generate_text(0, 120)
    long_text = generate_text(1, 30_000)
    edit_chain = [generate_text(2, 150)]
    for step in range(25):
        edit_chain.append(mutate_text(edit_chain[-1], step, 1))
    near_duplicates = [mutate_text(base_text, seed, seed % 7) for seed in range(90)]
    unrelated = [
        f"{base_text[:90]} {generate_text(seed, 3 + seed % 40)}"
        for seed in range(100, 140)
    ]
    return make_document_rows(
        [
            *near_duplicates,
            *[base_text] * 30,
            *edit_chain,
            *unrelated,
            long_text,
            mutate_text(long_text, 0, 200),
        ]
    )


def reference_jaccard_join(rows: list[tuple], width: int, percent: int) -> list[tuple]:
    def get_shingles(words: list[bytes]) -> set[tuple]:
        starts = range(max(len(words) - width + 1, bool(words)))
        return {tuple(words[i : i + width]) for i in starts}

    shingle_sets = [
        get_shingles((text or "").encode().lower().split()) for _, text in rows
    ]
    groups = [{i} for i in range(len(rows))]
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (overlap := len(a & b)) and 100 * overlap >= percent * (
            len(a) + len(b) - overlap
        ):
            merged = groups[i] | groups[j]
            for member in merged:
                groups[member] = merged
    component_ids = [
        min({rows[i][0] for i in group} - {None}, default=None) for group in groups
    ]
    return [
        (row[0], len(shingles), component_id)
        for row, shingles, component_id in zip(rows, shingle_sets, component_ids)
    ]


@pytest.mark.parametrize(
    ("width", "percent", "sizes"),
    [(3, 90, {}), (5, 80, {"pack_bytes": 20_000, "tile_tokens": 4000})],
)
def test_groups_match_all_pairs_reference(spark, width, percent, sizes):
    rows = make_near_duplicate_rows()
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, rows), width, percent, **sizes
    )
    actual = collect_sorted_rows(groups_df, "doc_id", "n_shingles", "component_id")
    assert_same_rows(actual, reference_jaccard_join(rows, width, percent))


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(12)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:-1])), (3, " ".join(words[2:]))]
    groups_df = find_near_duplicate_groups(create_documents_df(spark, rows), 3, 90)
    assert collect_sorted_rows(groups_df, "doc_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]


@pytest.mark.parametrize("percent", [35, 80, 90, 100])
@pytest.mark.parametrize("levels", [(1, 3), (8,), (20,), (2, 8, 8, 20, 20)])
def test_similar_sets_share_a_signature_within_size_bounds(percent, levels):
    rng = np.random.default_rng(percent)
    for size in (1, 2, 3, 4, 5, 8, 9, 16, 17, 33, 70):
        hashes = rng.integers(0, 2**64, size + 2, np.uint64)
        tokens = np.sort(encode_frequency_class(hashes, rng.choice(levels, size + 2)))
        token_sets = [
            tokens[rng.random(size + 2) < (percent + 100) / 200] for _ in range(30)
        ]
        token_sets = [token_set for token_set in token_sets if len(token_set)]
        sizes = np.array([*map(len, token_sets)])
        size_bounds = defaultdict(dict)
        for batch in prefix_signatures(
            np.concatenate(token_sets), sizes_to_offsets(sizes), sizes, percent
        ):
            for signature, set_id, size_bound in zip(*batch):
                size_bounds[set_id][signature] = max(
                    size_bound, size_bounds[set_id].get(signature, 0)
                )
        for (i, a), (j, b) in combinations(enumerate(map(set, token_sets)), 2):
            if 100 * len(a & b) >= percent * len(a | b):
                shared_signatures = size_bounds[i].keys() & size_bounds[j].keys()
                assert any(
                    size_bounds[i][x] >= len(b) and size_bounds[j][x] >= len(a)
                    for x in shared_signatures
                )


def test_combining_frequent_tokens_reduces_candidate_pairs():
    rng = np.random.default_rng(0)
    hashes = np.sort(rng.integers(0, 2**64, 4000, np.uint64))
    members = np.concatenate(
        [np.sort(rng.choice(hashes, 200, False)) for _ in range(100)]
    )
    sizes = np.full(100, 200)

    def count_candidate_pairs(level: int) -> int:
        tokens = encode_frequency_class(members, np.full(len(members), level))
        inverted_index = defaultdict(set)
        for signatures, set_ids, _ in prefix_signatures(
            tokens, sizes_to_offsets(sizes), sizes, 90
        ):
            for signature, set_id in zip(signatures, set_ids):
                inverted_index[signature].add(set_id)
        return len(
            {
                pair
                for postings in inverted_index.values()
                for pair in combinations(sorted(postings), 2)
            }
        )

    assert (
        count_candidate_pairs(1)
        > 3 * count_candidate_pairs(8)
        > 20 * count_candidate_pairs(20)
    )


def test_long_path_and_star_graphs_form_two_components(spark):
    edges = [(i, i + 1) for i in range(300)] + [(1000, 1001 + i) for i in range(300)]
    random.Random(0).shuffle(edges)
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        create_df(spark, edges, "a long, b long")
    ).collect():
        nodes_by_component[component].add(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        [*range(301)],
        [*range(1000, 1301)],
    ]


def test_deduplication_keeps_one_row_per_group(spark):
    a, b, c = (generate_text(seed, 200) for seed in range(3))
    expected = [(1, a), (1, b), (None, c), (7, ""), (8, None)]
    documents_df = create_documents_df(
        spark, [*expected, (1, a), (2, mutate_text(a, 0, 2)), (None, a), (3, b)]
    )
    deduplicated_df = remove_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert_same_rows(collect_sorted_rows(deduplicated_df, "doc_id", "text"), expected)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, small):
    documents_df = queries.read_table(spark, small, "documents")
    expected = run_duckdb_query(sql.SIMILAR_DOCUMENTS_SQL, documents=documents_df)
    assert_same_rows(
        collect_sorted_rows(queries.similar_documents(spark, small)), expected
    )
