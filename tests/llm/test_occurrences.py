import random

import numpy as np
import pyarrow as pa
import pytest

from riskframe.llm.batches import offsets_to_row_indices
from riskframe.llm.occurrences import map_hits, build_seeds
from riskframe.llm.words import GOLDEN_RATIO_64, hash_ngrams, mix64
from tests.llm.corpus import create_partitioned_df


@pytest.mark.parametrize(
    "spread", [1, int(GOLDEN_RATIO_64)], ids=["only low bits differ", "all bits differ"]
)
def test_each_seed_is_matched_to_its_first_occurrence(spark, spread):
    def build_word_length_seeds(words, doc_ids):
        row_indices = offsets_to_row_indices(words.offsets)
        hashes = (words.ends - words.starts).astype(np.uint64) * np.uint64(spread)
        return build_seeds(
            hashes,
            doc_ids[row_indices],
            np.arange(len(row_indices)) - words.offsets[row_indices],
            1,
        )

    def to_record_batches(hits):
        yield pa.record_batch(
            {name: hits[name] for name in ("doc", "start", "source", "source_start")}
        )

    rng = random.Random(0)
    first_occurrences = {}
    expected = []
    texts = [["x" * rng.randint(1, 3 + doc) for _ in range(900)] for doc in range(40)]
    for doc, words in enumerate(texts):
        for start, word in enumerate(words):
            if (first := first_occurrences.setdefault(word, (doc, start)))[0] < doc:
                expected.append((doc, start, *first))
    docs = create_partitioned_df(
        spark, enumerate(map(" ".join, texts)), "doc long, text string"
    )
    hits = map_hits(
        docs,
        build_word_length_seeds,
        to_record_batches,
        "doc long, start int, source long, source_start int",
    )
    assert sorted(hits.collect()) == expected


@pytest.mark.parametrize("width", [1, 2, 3, 4, 7, 50])
def test_ngram_hashes_match_polynomial_hash_on_short_inputs(width):
    powers = [int(GOLDEN_RATIO_64) ** power for power in reversed(range(width))]
    for count in range(width + 5):
        hashes = mix64(np.arange(1, count + 1, dtype=np.uint64))
        windows = [
            hashes[start : start + width].tolist() for start in range(count - width + 1)
        ]
        sums = [
            sum(word * power for word, power in zip(window, powers)) % 2**64
            for window in windows
        ]
        assert (
            hash_ngrams(hashes, width).tolist()
            == mix64(np.array(sums, np.uint64)).tolist()
        )
