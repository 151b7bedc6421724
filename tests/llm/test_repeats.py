import hashlib
import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm.queries import read_table, repeated_bytes
from riskframe.llm.repeats import remove_repeats
from riskframe.llm.suffix_sorting import compute_lyndon_groups, build_suffix_array
from tests.llm.corpus import (
    preserves_colliding_columns,
    random_words,
    create_partitioned_df,
    join_words,
    with_colliding_columns,
)


def brute_force_repeats(
    texts: list[str | None], length: int
) -> list[tuple[bytes, list[tuple[int, int]]]]:
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        removed = [False] * len(data)
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                removed[start : start + length] = [True] * length
            seen.add(window)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removed.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed) if not is_removed
        )
        results.append((kept_bytes, [(run[0], run[-1] + 1) for run in runs]))
    return results


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.integers(0, 2), max_size=20), st.integers(1, 3))
def test_suffix_array_and_lyndon_groups_match_brute_force(pattern, repetitions):
    text = pattern * repetitions
    starts = range(len(text))
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        starts, key=lambda start: text[start:]
    )

    groups, previous_smaller = compute_lyndon_groups(np.array(text))
    assert previous_smaller == [
        max((j for j in range(i) if text[j:] < text[i:]), default=-1) for i in starts
    ]
    prefixes = [
        text[i : next(j for j in range(i, len(text) + 1) if text[j:] < text[i:])]
        for i in starts
    ]
    assert groups == [sorted(prefixes).index(prefix) for prefix in prefixes]


@pytest.mark.parametrize(("length", "max_bucket"), [(100, 10_000), (23, 4)])
def test_overlapping_and_periodic_repeats_match_brute_force(spark, length, max_bucket):
    rng, source_text = random.Random(length), join_words(random_words(0, 150)).replace(
        "e", "é"
    )
    source_text += "ab" * 90 + "c" * 150
    starts_per_doc = (
        rng.sample(range(len(source_text)), rng.randint(0, 5)) for _ in range(120)
    )
    texts = [
        "".join(
            source_text[start : start + rng.randint(1, 2 * length)] for start in starts
        )
        for starts in starts_per_doc
    ]
    unique = join_words(random_words(1, 9000))
    texts += [
        None,
        unique,
        f"#{unique[16_350 : 16_350 + length]}#",
        f"#{unique[500 : 499 + length]}#",
    ]
    rows = (
        remove_repeats(
            create_partitioned_df(spark, enumerate(texts, -60)), length, max_bucket
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.kept, row.removed_spans) for row in rows] == brute_force_repeats(
        texts, length
    )
    assert rows[-2].kept == b"##" and rows[-1].removed_spans == []


def test_handles_edge_case_rows(spark):
    text = join_words(random_words(0, 40))
    docs = with_colliding_columns(
        create_partitioned_df(
            spark, [(None, text), (5, text), (5, text), (6, None), (7, "")]
        ),
        "kept",
    )
    rows = remove_repeats(docs).collect()
    expected = [(None, b""), (5, text.encode()), (5, b""), (6, b""), (7, b"")]
    assert preserves_colliding_columns(rows) and sorted(
        ((row.doc_id, row.kept) for row in rows), key=str
    ) == sorted(expected, key=str)
    assert remove_repeats(create_partitioned_df(spark, [])).collect() == []


def test_sample_corpus_digests_match_brute_force(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").orderBy("doc_id").collect()
    expected = [
        (
            doc.doc_id,
            len(doc.text.encode()),
            sum(end - start for start, end in spans),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc, (kept_bytes, spans) in zip(
            docs, brute_force_repeats([doc.text for doc in docs], 100)
        )
    ]
    assert sorted(repeated_bytes(spark, small_dir).collect()) == expected
