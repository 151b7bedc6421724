import pytest
from pyspark.sql import functions as F

from riskframe.llm import fingerprints
from riskframe.llm.fingerprints import (
    estimate_containment,
    fingerprint_documents,
    merge_sketches,
    estimate_jaccard,
    compute_sketch,
)
from tests.llm.corpus import (
    preserves_colliding_columns,
    random_words,
    create_partitioned_df,
    join_words,
    with_colliding_columns,
)

LEFT, RIGHT = "left", "right"


def compute_sketch_metrics(spark, left: str | None, right: str | None, *metrics):
    pair_df = create_partitioned_df(
        spark, [(left, right)], f"{LEFT} string, {RIGHT} string"
    )
    sketches_df = pair_df.select(
        *(compute_sketch(F.col(name)).alias(name) for name in pair_df.columns)
    )
    return tuple(
        sketches_df.select(
            *(metric(F.col(LEFT), F.col(RIGHT)) for metric in metrics)
        ).first()
    )


def test_containment_for_documents_of_very_different_sizes(spark):
    long_doc = random_words(0, 100_000)
    containment, jaccard = compute_sketch_metrics(
        spark,
        join_words(long_doc[-200:]),
        join_words(long_doc),
        estimate_containment,
        estimate_jaccard,
    )
    assert containment == 1 and jaccard < 0.01
    assert compute_sketch_metrics(
        spark,
        join_words(long_doc[:1500], random_words(1, 4500)),
        join_words(long_doc),
        estimate_containment,
    )[0] == pytest.approx(0.25, abs=0.05)


def test_sketch_merging_and_downsampling_are_exact(spark):
    words = random_words(0, 8000)
    rows = [
        (0, join_words(words)),
        (1, join_words(words[:6000])),
        (1, join_words(words[2000:])),
    ]
    sketches_df = fingerprint_documents(create_partitioned_df(spark, rows))
    full_doc = (
        sketches_df.where("doc_id = 0")
        .select(
            "sketch",
            fingerprints.thinned(F.col("sketch"), 1 / 32).alias("thinned"),
            compute_sketch(F.col("text"), 1 / 32).alias("sparse"),
            fingerprints.estimate_shingle_count(F.col("sketch")).alias("shingles"),
        )
        .first()
    )
    assert (
        full_doc.thinned == full_doc.sparse != []
        and full_doc.shingles == pytest.approx(8000, rel=0.1)
    )
    assert max(full_doc.sketch) < 2**60 and full_doc.sketch == sorted(
        set(full_doc.sketch)
    )

    union, jaccard = compute_sketch_metrics(
        spark, rows[1][1], rows[2][1], merge_sketches, estimate_jaccard
    )
    by_group = (
        fingerprints.merge_sketches_by_group(sketches_df, "doc_id")
        .where("group = 1")
        .orderBy("hash")
        .collect()
    )
    assert union == full_doc.sketch == [
        row.hash for row in by_group
    ] and jaccard == pytest.approx(0.5, abs=0.05)


def test_handles_edge_case_rows(spark):
    rows = [(1, None), (2, " \n"), (None, "One  two"), (3, "one two"), (3, "one two")]
    result = fingerprint_documents(
        with_colliding_columns(create_partitioned_df(spark, rows), "sketch"), fraction=1
    ).collect()
    sketches = {row.text: row.sketch for row in result}
    assert len(result) == 5 and preserves_colliding_columns(result)
    assert (
        sketches[None] == sketches[" \n"] == []
        and sketches["One  two"] == sketches["one two"] != []
    )
    assert compute_sketch_metrics(
        spark, None, "", estimate_containment, estimate_jaccard
    ) == (None, 1)
    assert fingerprint_documents(create_partitioned_df(spark, [])).collect() == []
