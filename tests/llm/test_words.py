import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm.batches import iter_slices, rebatch_by_key
from riskframe.llm.edits import find_best_occurrence, edit_distance
from riskframe.llm.words import shingles, split_words, sliding_window_argmin
from tests.llm.corpus import levenshtein_last_row

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "A", "é", "É", " ", "\t", "\x0b", " ", "\0", "abcdefgh", "x" * 47]
)
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=12).map("".join), max_size=6
)
SYMBOLS = st.lists(st.integers(0, 2), max_size=14)
hypothesis_settings = settings(deadline=None, database=None)


@hypothesis_settings
@given(TEXTS, st.integers(1, 4))
def test_shingle_hashes_are_equal_iff_words_are_equal(texts, width):
    shingle_hashes = shingles(
        split_words(pa.array(["cut off", *texts], pa.string())[1:]), width
    )
    pairs = set()
    for text, row, distinct in zip(
        texts, shingle_hashes.rows(), shingle_hashes.distinct().rows(), strict=True
    ):
        words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        expected = [
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        ]
        pairs |= set(zip(expected, row.tolist(), strict=True))
        assert distinct.tolist() == sorted(set(row.tolist()))
    assert (
        len(pairs) == len(dict(pairs)) == len({hash_value for _, hash_value in pairs})
    )


@hypothesis_settings
@given(SYMBOLS, st.integers(1, 7))
def test_sliding_window_argmin_returns_leftmost_minimum(values, window):
    expected = [
        start + np.argmin(values[start : start + window])
        for start in range(len(values) - window + 1)
    ]
    assert (
        sliding_window_argmin(
            np.array(values, np.uint64) << np.uint64(40), window
        ).tolist()
        == expected
    )


@hypothesis_settings
@given(SYMBOLS, SYMBOLS)
def test_edit_distances_match_reference_levenshtein(pattern, text):
    assert (
        edit_distance(pattern, text)
        == levenshtein_last_row(pattern, text, anchored=True)[-1]
    )
    if pattern:
        edits, start, end = find_best_occurrence(pattern, text)
        assert (
            edits
            == min(levenshtein_last_row(pattern, text, anchored=False))
            == edit_distance(pattern, text[start:end])
        )


@hypothesis_settings
@given(SYMBOLS, st.integers(1, 5))
def test_rebatch_by_key_does_not_split_groups(keys, batch_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    keys_per_batch = [
        batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")
    ]
    assert [key for batch_keys in keys_per_batch for key in batch_keys] == sorted(keys)
    assert sum(len(set(batch_keys)) for batch_keys in keys_per_batch) == len(set(keys))


def test_slices_are_bounded_by_bytes():
    texts = pa.array(["ab", None, "cd", "x" * 20, "e", "f"])
    assert list(iter_slices(texts, 4)) == [slice(0, 3), slice(3, 4), slice(4, 6)]
