import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from riskframe.llm import voronoi
from riskframe.llm.components import connected_components
from riskframe.llm.jaccard import (
    JaccardJoin,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_pairs,
)
from riskframe.llm.neighbourhoods import compute_signatures
from riskframe.llm.queries import (
    NEAR_DUPLICATE_COMPONENTS_SQL,
    near_duplicate_components,
)
from tests.helpers import assert_same_table, run_sql
from tests.llm.corpus import (
    apply_random_edits,
    preserves_colliding_columns,
    random_words,
    create_partitioned_df,
    join_words,
    with_colliding_columns,
)


def shingle_set(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_similar_pairs(sets: dict, threshold: Fraction) -> set[tuple[int, int]]:
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2)
    )
    return {
        (b, a)
        for a, b, n in overlaps
        if n and n >= threshold * (len(sets[a]) + len(sets[b]) - n)
    }


def groups(sets: dict, threshold: Fraction) -> list[tuple[int, int, int]]:
    roots = {doc: doc for doc in sets}
    for edge in brute_force_similar_pairs(sets, threshold):
        low, high = sorted(roots[node] for node in edge)
        roots = {doc: low if root == high else root for doc, root in roots.items()}
    return [(doc, len(sets[doc]), roots[doc]) for doc in sorted(sets)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Return sliding windows that pivots can partition, a tight cluster that they cannot, and edge cases."""
    long_doc = random_words(0, 700)
    base_doc = random_words(1, 150)
    short_doc = random_words(2, 12)
    windows = [
        join_words(long_doc[start : start + 100])
        for start in range(0, 600, 4)
        if start % 200 != 100
    ]
    cluster = [
        join_words(apply_random_edits(base_doc, seed % 5, seed)) for seed in range(80)
    ]
    edge_cases = [None, None, " ", "Two\tWords", "two words", "É", "é"]
    corpus = [
        *windows,
        *cluster,
        join_words(short_doc),
        join_words(short_doc[:-1]),
        *edge_cases,
    ]
    random.Random(0).shuffle(corpus)
    return corpus


@pytest.mark.parametrize(
    "threshold", [Fraction(1), Fraction(9, 10), Fraction(4, 5), Fraction(1, 3)]
)
def test_signature_overlap_exceeds_drop_allowance_at_threshold(threshold):
    rng = np.random.default_rng(0)
    for union_size in [*range(1, 300)] * 3:
        elements, diff_size = rng.integers(
            2**64, size=union_size, dtype=np.uint64
        ), int(union_size * (1 - threshold))
        offset = rng.choice([0, diff_size // 2])
        grids = [
            compute_signatures(np.sort(subset), threshold)
            for subset in (
                elements[offset:],
                elements[: union_size - diff_size + offset],
            )
        ]
        assert any(
            len(set(a) & set(b)) > max(s, t) for s, a in grids[0] for t, b in grids[1]
        )


def test_recursive_partitioning_finds_all_pairs_with_few_comparisons(monkeypatch):
    sets = [np.arange(start, start + 40, dtype=np.uint64) for start in range(600)]
    recorded_distances = []
    original_distances = voronoi.SetIndex.distances
    monkeypatch.setattr(
        voronoi.SetIndex,
        "distances",
        lambda *args: recorded_distances.append(original_distances(*args))
        or recorded_distances[-1],
    )
    result = voronoi.find_close_pairs(sets, np.full(600, 40), 0.1, np.arange(600))
    pairs = {
        (max(pivot, other), min(pivot, other))
        for pivot, neighbours, _ in result
        for other in neighbours
    }
    assert pairs == brute_force_similar_pairs(
        dict(enumerate(map(frozenset, sets))), Fraction(9, 10)
    )
    assert sum(map(len, recorded_distances)) < 600**2 / 8


def test_connected_components_with_long_path_and_high_degree_node(spark):
    path = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((2000, leaf) for leaf in range(1000, 1300)),
        (5, 5),
        (path[1], path[0]),
    ]
    roots = dict(
        connected_components(
            create_partitioned_df(spark, edges, "doc long, root long")
        ).collect()
    )
    assert roots == dict.fromkeys(path, 0) | dict.fromkeys(
        [*range(1000, 1300), 2000], 1000
    )


def test_groups_match_brute_force_when_regions_exceed_task_size(spark, texts):
    groups_df = find_near_duplicate_groups(
        create_partitioned_df(spark, enumerate(texts)),
        JaccardJoin(0.9, 3, task_elements=6000),
    )
    assert sorted(groups_df.collect()) == groups(
        {n: shingle_set(t, 3) for n, t in enumerate(texts)}, Fraction(9, 10)
    )


def test_pairs_match_brute_force_when_regions_exceed_task_size(spark, texts):
    sets = [shingle_set(text, 5) for text in texts]
    exact_duplicates = {
        (doc, sets.index(shingles))
        for doc, shingles in enumerate(sets)
        if shingles and sets.index(shingles) < doc
    }
    expected = (
        brute_force_similar_pairs(
            {sets.index(shingles): shingles for shingles in sets}, Fraction(4, 5)
        )
        | exact_duplicates
    )
    result = find_near_duplicate_pairs(
        create_partitioned_df(spark, enumerate(texts)), JaccardJoin(task_elements=6000)
    ).collect()
    assert sorted(row[:2] for row in result) == sorted(expected)
    assert all(
        similarity == pytest.approx(len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b, similarity in result
    )


def test_handles_edge_case_rows(spark):
    long_doc = random_words(0, 40_000)
    rows = [
        (None, join_words(long_doc)),
        (5, join_words(long_doc[9:])),
        (5, join_words(long_doc[9:])),
        (6, None),
        (7, None),
        (None, "own"),
    ]
    deduplicated = drop_near_duplicates(
        with_colliding_columns(create_partitioned_df(spark, rows), "root")
    ).collect()
    assert preserves_colliding_columns(deduplicated) and sorted(
        (row[:2] for row in deduplicated), key=str
    ) == sorted(rows[2:], key=str)
    assert find_near_duplicate_groups(create_partitioned_df(spark, [])).collect() == []


def test_sample_corpus_groups_match_reference_sql(spark, medium_dir):
    assert_same_table(
        near_duplicate_components(spark, medium_dir),
        run_sql(NEAR_DUPLICATE_COMPONENTS_SQL, medium_dir),
    )
