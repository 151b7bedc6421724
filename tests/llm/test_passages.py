import random
from itertools import combinations, pairwise

import pytest

from riskframe.llm import passages
from riskframe.llm.chaining import (
    Match,
    build_collinear_chains,
    extend_match_to_passage,
)
from riskframe.llm.edits import edit_distance
from riskframe.llm.passages import remove_passages
from riskframe.llm.queries import read_table, repeated_passages
from riskframe.llm.staging import BATCH_OPTION
from tests.llm.corpus import (
    apply_random_edits,
    preserves_colliding_columns,
    levenshtein_last_row,
    random_words,
    create_partitioned_df,
    join_words,
    with_colliding_columns,
)


def score(chain) -> float:
    gaps = [b[side] - a[side] - a.length for a, b in pairwise(chain) for side in (0, 1)]
    return (
        sum(match.length for match in chain) - 0.25 * sum(gaps)
        if min(gaps, default=0) >= 0
        else -1
    )


@pytest.mark.parametrize("seed", range(20))
def test_first_chain_has_highest_score_of_all_subsets(seed):
    rng = random.Random(seed)
    matches = [
        Match(12 * index, rng.randrange(100), rng.randint(4, 12)) for index in range(9)
    ]
    chains = build_collinear_chains(matches, 0.25)
    assert score(chains[0]) == max(
        score(chain) for size in range(1, 10) for chain in combinations(matches, size)
    )
    assert sorted(match for chain in chains for match in chain) == matches


def test_removes_duplicate_passages_and_preserves_other_text(spark):
    shared = random_words(0, 400)
    periodic = random_words(1, 3) * 30
    unique = [random_words(100 + n, 30) for n in range(12)]
    cases = [
        (join_words(unique[0], shared[:35]), None),
        (join_words(unique[1], shared, periodic), None),
        (
            join_words(unique[2], shared[:50], unique[3]),
            join_words(unique[2], unique[3]),
        ),
        (join_words(unique[4], shared[100:149], unique[5]), None),
        (
            join_words(shared[:100], unique[6], shared[130:]).upper(),
            join_words(unique[6], [""]).upper(),
        ),
        (
            join_words(shared[200:240], random_words(2, 9), shared[240:280], unique[7]),
            join_words(unique[7]),
        ),
        (
            join_words(shared[300:360], unique[8], shared[300:360], shared[:60]),
            join_words(unique[8], [""]),
        ),
        (join_words(periodic, unique[9]), join_words(unique[9])),
        (join_words(unique[10], unique[11], unique[10], unique[11]), None),
    ]
    rows = (
        remove_passages(
            create_partitioned_df(spark, enumerate(text for text, _ in cases))
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == [trimmed or text for text, trimmed in cases]
    assert rows[2].passages == [(30, 80, 1, 30, 80, 0)] and rows[5].passages == [
        (0, 89, 1, 230, 310, 9)
    ]


def test_detects_fuzzy_duplicates_with_valid_alignments(spark):
    source = random_words(0, 6000)
    texts = [source] + [
        random_words(100 + n, 20)
        + apply_random_edits(source[100 * n : 100 * n + 100], 8 if n < 50 else 70, n)
        + random_words(200 + n, 20)
        for n in range(60)
    ]
    rows = (
        remove_passages(create_partitioned_df(spark, enumerate(map(join_words, texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert sum(row.n_removed_words >= 80 for row in rows[1:51]) >= 47 and not any(
        row.passages for row in rows[51:]
    )
    for row in rows:
        for start, end, _, source_start, source_end, edits in row.passages:
            passage = texts[row.doc_id][start:end]
            distance = levenshtein_last_row(
                passage, source[source_start:source_end], anchored=True
            )[-1]
            assert (
                distance <= edits <= (end - start) / 5
                and 20 <= start
                and end <= row.n_words - 20
            )


def count_trimmed_copies(
    spark, sources: list[list[str]], copies: list[list[str]]
) -> int:
    texts = [
        join_words(random_words(1000 + n, 20), text, random_words(2000 + n, 20))
        for n, text in enumerate(sources + copies)
    ]
    rows = (
        remove_passages(create_partitioned_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert not any(row.passages for row in rows[: len(sources)])
    for row in rows:
        for start, end, source, source_start, source_end, edits in row.passages:
            passage = texts[row.doc_id].split()[start:end]
            source_passage = texts[source].split()[source_start:source_end]
            assert (
                edit_distance(passage, source_passage) <= edits <= (end - start) / 5
                and 20 <= start
                and end <= row.n_words - 20
            )
    return sum(row.n_removed_words >= 50 for row in rows)


@pytest.mark.parametrize("percent", [10, 15, 20])
def test_detects_minimum_length_passages_with_random_edit_positions(spark, percent):
    rng = random.Random(percent)
    copies = [random_words(n, 50 + n % 11) for n in range(220)]
    sources = [list(copy) for copy in copies]
    for words in sources:
        for position in sorted(
            rng.sample(range(1, len(words) - 1), len(words) * percent // 100),
            reverse=True,
        ):
            words[position : position + 1] = rng.choice(
                [[], [f"other{position}"], [f"other{position}", words[position]]]
            )
    assert count_trimmed_copies(spark, sources, copies) == 220


def test_detects_passages_with_evenly_spaced_edits(spark):
    steps = [5, 6, 7, 8, 10] * 10
    sources = [random_words(n, 61) for n in range(len(steps))]
    copies = [
        [w if n % step else w + "0" for n, w in enumerate(words, 1)]
        for words, step in zip(sources, steps)
    ]
    assert count_trimmed_copies(spark, sources, copies) == 50


def test_removes_exact_duplicate_when_shorter_fragments_occur_earlier(spark):
    parts = [
        part
        for n in range(50)
        for passage in [random_words(n, 60)]
        for part in (passage[:40], passage[20:], passage, passage)
    ]
    texts = [
        join_words(random_words(1000 + n, 20), part, random_words(2000 + n, 20))
        for n, part in enumerate(parts)
    ]
    rows = (
        remove_passages(create_partitioned_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert (
        sum(row.passages == [(20, 80, row.doc_id - 1, 20, 80, 0)] for row in rows[3::4])
        == 50
    )
    assert [row.n_removed_words for row in rows] == [0, 0, 0, 60] * 50


def test_removes_entire_periodic_run_when_source_has_fewer_repetitions(spark):
    patterns = [random_words(period, period) for period in (1, 2, 3, 7, 20)]
    sources = [
        random_words(100 + n, 30) + pattern * (100 // len(pattern))
        for n, pattern in enumerate(patterns)
    ]
    texts = sources + [
        pattern * 333 + random_words(200 + n, 30) for n, pattern in enumerate(patterns)
    ]
    rows = (
        remove_passages(create_partitioned_df(spark, enumerate(map(join_words, texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == [
        *map(join_words, sources),
        *(join_words(text[-30:]) for text in texts[5:]),
    ]
    for row in rows:
        for start, end, source, source_start, source_end, edits in row.passages:
            assert (
                edits
                or texts[row.doc_id][start:end]
                == texts[source][source_start:source_end]
            )


def test_periodic_runs_produce_bounded_intermediate_rows(spark, monkeypatch):
    tables = {}

    def spy_stored(df, label, original=passages.stored):
        return tables.setdefault(label, original(df, label))

    monkeypatch.setattr(passages, "stored", spy_stored)
    pattern = random_words(1, 2)
    shared = random_words(2, 60)
    texts = [random_words(100 + n, 20) + pattern * (100 + 50 * n) for n in range(20)]
    spaced_repeats = [
        word
        for n, gap in enumerate([15, 15, 15, 20, 25, 25, 15])
        for word in shared + random_words(200 + n, gap)
    ]
    texts += [shared[:40], shared[20:], shared, spaced_repeats]
    rows = (
        remove_passages(create_partitioned_df(spark, enumerate(map(join_words, texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_removed_words for row in rows] == [
        0,
        *(len(text) - 20 for text in texts[1:20]),
        0,
        0,
        0,
        7 * 60,
    ]
    assert [passage.start_word for passage in rows[-1].passages] == [
        0,
        75,
        150,
        225,
        305,
        390,
        475,
    ]
    assert tables["repeats"].where("doc < 20").count() <= 2 * 19


def test_alignment_stops_where_texts_diverge():
    comparisons = []

    class TrackedWord(int):
        __hash__ = int.__hash__

        def __eq__(self, other):
            comparisons.append(other)
            return int(self) == int(other)

    text, source = (
        [
            *map(
                TrackedWord,
                [*range(base, base + 99), *range(60), *range(base, base + 99)],
            )
        ]
        for base in (100, 200)
    )
    assert extend_match_to_passage(text, source, Match(99, 99, 60), 50, 0.8, 12) == (
        99,
        159,
        99,
        159,
        0,
    )
    assert len(comparisons) <= 4


@pytest.mark.parametrize("chosen", [None, "1k"])
def test_seeds_use_small_batches_and_session_batch_limit_is_preserved(
    spark, monkeypatch, chosen
):
    session, batch_limits = spark.newSession(), []
    if chosen:
        session.conf.set(BATCH_OPTION, chosen)

    def spy_stored(df, label, original=passages.stored):
        batch_limits.append(session.conf.get(BATCH_OPTION))
        return original(df, label)

    monkeypatch.setattr(passages, "stored", spy_stored)
    rows = (
        remove_passages(
            create_partitioned_df(
                session, enumerate([join_words(random_words(0, 60))] * 2)
            )
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_removed_words for row in rows] == [0, 60]
    assert (
        batch_limits == [chosen or "5m"] * 3
        and session.conf.get(BATCH_OPTION, None) == chosen
    )


def test_handles_edge_case_rows(spark):
    text = join_words(random_words(0, 40_000))
    docs = with_colliding_columns(
        create_partitioned_df(
            spark, [(None, text), (5, text), (5, text), (6, None), (7, " ")]
        ),
        "passages",
    )
    rows = remove_passages(docs).collect()
    expected = [(None, ""), (5, text), (5, ""), (6, None), (7, " ")]
    assert preserves_colliding_columns(rows) and sorted(
        ((row.doc_id, row.text) for row in rows), key=str
    ) == sorted(expected, key=str)
    assert remove_passages(create_partitioned_df(spark, [])).collect() == []


def test_removes_all_exact_repeats_and_only_near_duplicates_from_sample_corpus(
    spark, medium_dir
):
    rows_by_doc = {
        row.doc_id: row for row in repeated_passages(spark, medium_dir).collect()
    }
    seen_windows = set()
    n_repeated_words = 0
    words_by_doc = {}
    for doc in read_table(spark, medium_dir, "documents").orderBy("doc_id").collect():
        words = doc.text.encode().lower().split()
        windows = [
            hash(tuple(words[start : start + 50])) for start in range(len(words) - 49)
        ]
        repeated_positions = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen_windows
            for offset in range(50)
        }
        removed_positions = {
            position
            for passage in rows_by_doc[doc.doc_id].passages
            for position in range(passage.start_word, passage.end_word)
        }
        assert repeated_positions <= removed_positions
        for start, end, source, source_start, source_end, _ in rows_by_doc[
            doc.doc_id
        ].passages:
            assert end - start >= max(
                50,
                5
                * edit_distance(
                    words[start:end], words_by_doc[source][source_start:source_end]
                ),
            )
        assert rows_by_doc[doc.doc_id].text.encode().lower().split() == [
            w for n, w in enumerate(words) if n not in removed_positions
        ]
        seen_windows.update(windows)
        words_by_doc[doc.doc_id] = words
        n_repeated_words += len(repeated_positions)
    assert n_repeated_words > 0
