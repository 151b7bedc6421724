import corpus_pipeline
from riskframe.llm.staging import stored
from tests.llm.corpus import (
    apply_random_edits,
    preserves_colliding_columns,
    random_words,
    create_partitioned_df,
    join_words,
    with_colliding_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, n_chars long"


def write_input_tables(spark, input_dir, rows, labels, benchmark_items):
    tables = {
        "documents": with_colliding_columns(
            create_partitioned_df(spark, rows, DOCUMENTS_SCHEMA),
            "keep",
            "n_words",
            "matches",
            "document",
        ),
        "labels": create_partitioned_df(
            spark, labels, "doc_id long, quality int, toxic int"
        ),
        "benchmark": create_partitioned_df(
            spark, benchmark_items, "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{input_dir}/{name}.parquet")
    return spark.read.parquet(f"{input_dir}/documents.parquet")


def test_each_stage_drops_expected_documents_and_preserves_clean_ones(spark, tmp_path):
    # Synthetic documents: 20 low-quality, 20 toxic and 20 clean.
    texts = {
        n: join_words([f"{word.upper()}!!" for word in random_words(n, 60)])
        for n in range(20)
    }
    texts |= {
        n: join_words(random_words(n, 200), ["nitwit"] * (n < 40))
        for n in range(20, 60)
    }
    labels = [(n, int(n >= 20), int(20 <= n < 40)) for n in texts if n % 10]
    benchmark_item = random_words(100, 25)
    unique_words = random_words(101, 150)
    texts |= {
        60: join_words(apply_random_edits(random_words(40, 200), 2, 0)),
        61: join_words(random_words(41, 200)[:60], unique_words),
        62: join_words(random_words(42, 200)[:90], random_words(43, 200)[:90]),
        63: join_words(
            random_words(102, 150), apply_random_edits(benchmark_item, 2, 0)
        ),
    }
    rows = [(doc_id, text, len(text)) for doc_id, text in texts.items()]
    rows += [rows[50], (None, join_words(random_words(103, 150)), None)]
    docs = write_input_tables(
        spark,
        tmp_path,
        rows,
        [*labels, (None, None, None)],
        [(0, join_words(benchmark_item)), (1, None)],
    )

    expected_ids, schema = {*texts, None}, docs.dtypes
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(40), [60], [62], [63]]
    ):
        docs = stored(stage(spark, docs, str(tmp_path)), name)
        result, expected_ids = docs.collect(), expected_ids - set(dropped_ids)
        assert (
            {row.doc_id for row in result} == expected_ids
            and docs.dtypes == schema
            and preserves_colliding_columns(result)
        )
    assert {row[:3] for row in result} - set(rows) == {
        (61, join_words(unique_words), len(join_words(unique_words)))
    } and len(result) == len(expected_ids)
    assert {
        row.doc_id
        for row in corpus_pipeline.pack_sequences(spark, docs, str(tmp_path)).collect()
    } == expected_ids


def test_null_and_empty_documents_pass_all_stages_without_labels(spark, tmp_path):
    write_input_tables(spark, tmp_path, [(1, None, None), (2, "", 0)], [], [])
    assert sorted(
        row[:3] for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    ) == [(1, 0, 1), (2, 0, 1)]


def test_empty_input_produces_no_sequences_and_preserves_session_config(
    spark, tmp_path
):
    write_input_tables(spark, tmp_path, [], [], [])
    session = spark.newSession()
    original_conf = session.conf.getAll
    assert corpus_pipeline.run(session, str(tmp_path)).collect() == []
    assert session.conf.getAll == original_conf
