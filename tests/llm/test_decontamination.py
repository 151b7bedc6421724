import numpy as np

from riskframe.llm.cgk import generate_walks_for_recall
from riskframe.llm.decontamination import find_contamination
from riskframe.llm.queries import benchmark_contamination, read_table
from tests.llm.corpus import (
    apply_random_edits,
    preserves_colliding_columns,
    levenshtein_last_row,
    random_words,
    create_partitioned_df,
    join_words,
    with_colliding_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def test_higher_recall_requires_more_repetitions():
    repetitions = [
        generate_walks_for_recall(60, 12, recall, seed=0).coins.shape[1]
        for recall in (0.5, 0.99)
    ]
    assert repetitions[0] < repetitions[1]
    unrelated_sequences = np.random.default_rng(0).integers(
        2**64, size=(200, 60), dtype=np.uint64
    )
    keys = generate_walks_for_recall(60, 12, 0.99, seed=0).keys(unrelated_sequences)
    assert len(np.unique(keys[keys > 0])) == np.count_nonzero(keys)


def test_matches_agree_with_brute_force(spark):
    items = [random_words(size, size) for size in (1, 4, 5, 9, 14, 30, 64, 150)]
    texts, expected = [], {}
    for doc_id in range(320):
        item_id = doc_id % len(items)
        item = items[item_id]
        edited_item = apply_random_edits(item, len(item) * (doc_id % 7) // 20, doc_id)
        words = (
            random_words(1000 + doc_id, doc_id % 3 * 10)
            + edited_item
            + random_words(2000 + doc_id, doc_id % 5 * 5)
        )
        texts.append(join_words(words))
        if (
            edit_distance := min(levenshtein_last_row(item, words, anchored=False))
        ) * 5 <= len(item):
            expected[doc_id, item_id] = edit_distance

    benchmark_df = create_partitioned_df(
        spark, enumerate(map(join_words, items)), ITEMS_SCHEMA
    )
    rows = find_contamination(
        create_partitioned_df(spark, enumerate(texts)), benchmark_df, block_bytes=800
    ).collect()
    actual = {
        (row.doc_id, match.item_id): match.edits
        for row in rows
        for match in row.matches
    }
    assert actual.items() <= expected.items() and 0.99 * len(expected) <= len(
        actual
    ) < len(texts)
    assert all(
        pair in actual for pair, edit_distance in expected.items() if edit_distance == 0
    )


def test_handles_edge_case_rows(spark):
    item = random_words(0, 20)
    text_with_uppercase_item = join_words(
        random_words(1, 50_000), [f"{word.upper()}," for word in item]
    )
    rows = [
        (1, None),
        (2, ""),
        (3, join_words(item[:10])),
        (4, join_words(item[10:])),
        (None, text_with_uppercase_item),
        (None, text_with_uppercase_item),
    ]
    items = [
        (7, join_words(item)),
        (7, join_words(item)),
        (None, join_words(item)),
        (8, None),
        (9, " ?! "),
    ]
    docs_df = with_colliding_columns(
        create_partitioned_df(spark, rows).orderBy("doc_id").coalesce(1), "matches"
    )
    actual = find_contamination(
        docs_df,
        with_colliding_columns(
            create_partitioned_df(spark, items, ITEMS_SCHEMA), "doc_id"
        ),
    ).collect()
    assert preserves_colliding_columns(actual) and [
        row.contaminated for row in actual
    ] == [True, True, False, False, False, False]
    assert actual[0].matches == [
        (None, 0, 20, 50_000, 50_020),
        (7, 0, 20, 50_000, 50_020),
    ]

    assert not any(
        row.contaminated
        for row in find_contamination(
            docs_df, create_partitioned_df(spark, [], ITEMS_SCHEMA)
        ).collect()
    )
    assert (
        find_contamination(
            create_partitioned_df(spark, []),
            create_partitioned_df(spark, items, ITEMS_SCHEMA),
        ).collect()
        == []
    )


def test_flags_all_verbatim_matches_in_sample_corpus(spark, medium_dir):
    docs, items = (
        read_table(spark, medium_dir, name).collect()
        for name in ("documents", "benchmark")
    )
    verbatim_ids = {
        doc.doc_id for doc in docs if any(item.text in doc.text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in benchmark_contamination(spark, medium_dir).collect()
        if row.contaminated
    }
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(verbatim_ids)
    )
