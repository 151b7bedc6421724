import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.llm.ordinal import SparseMatrix, fit_cumulative_link, penalised_loss
from riskframe.llm.quality import fit_quality_model, grade_documents
from riskframe.llm.queries import CLEAN, labels_to_ratings, read_table
from tests.llm.corpus import (
    preserves_colliding_columns,
    random_words,
    create_partitioned_df,
    join_words,
    with_colliding_columns,
)

RATINGS_SCHEMA = "doc_id long, grade int"


def simulate_training_data(n_samples: int) -> tuple[SparseMatrix, np.ndarray]:
    rng = np.random.default_rng(0)
    features = rng.normal(size=(n_samples, 3))
    grades = np.searchsorted(
        [-1, 0.5, 2], features @ [2, -1, 0] + rng.logistic(size=n_samples)
    )
    return SparseMatrix(*np.nonzero(features), features.ravel(), features.shape), grades


def test_gradient_matches_finite_differences():
    params = np.linspace(-1, 1, 6)
    data = simulate_training_data(50)
    perturbations = np.eye(6) / 1e6
    loss_diffs = [
        penalised_loss(params + d, *data, 2)[0]
        - penalised_loss(params - d, *data, 2)[0]
        for d in perturbations
    ]
    assert penalised_loss(params, *data, 2)[1] == pytest.approx(
        np.array(loss_diffs) * 5e5, rel=1e-5
    )


def test_fit_recovers_weights_and_thresholds():
    weights, thresholds = fit_cumulative_link(
        *simulate_training_data(20_000), penalty=0.1
    )
    assert [*weights, *thresholds] == pytest.approx([2, -1, 0, -1, 0.5, 2], abs=0.06)


def test_held_out_accuracy_on_sample_corpus(spark, large_dir):
    docs = read_table(spark, large_dir, "documents")
    ratings = labels_to_ratings(read_table(spark, large_dir, "labels"))
    is_held_out = F.col("doc_id") % 4 == 0
    graded_df = grade_documents(
        docs.where(is_held_out),
        fit_quality_model(docs, ratings.where(~is_held_out)),
        CLEAN,
    )
    by_grade = (
        graded_df.join(ratings, "doc_id")
        .toPandas()
        .groupby("grade")[["keep", "expected_grade"]]
        .mean()
    )
    assert (
        by_grade.keep.tolist() == pytest.approx([0, 0, 1], abs=0.03)
        and by_grade.keep[CLEAN] > 0.99
    )
    assert by_grade.expected_grade.tolist() == pytest.approx([0, 1, 2], abs=0.3)


def test_handles_edge_case_rows_and_non_consecutive_grades(spark):
    # Synthetic texts in which a single keyword determines the rating.
    keywords = {1: "awful", 3: "fair", 5: "superb"}
    grades = [1, 3, 5] * 20
    docs = [
        (n, join_words(random_words(n, 20), [keywords[grade]]))
        for n, grade in enumerate(grades)
    ]
    ratings = [*enumerate(grades), (0, 5), (1, None), (None, 1), (999, 4)]
    training_df = with_colliding_columns(
        create_partitioned_df(spark, [*docs, docs[0], (None, "no id"), (2, None)]),
        "grade",
    )
    model = fit_quality_model(
        training_df,
        create_partitioned_df(spark, ratings, RATINGS_SCHEMA),
        sample_size=50,
    )
    assert (
        model.grades.tolist() == [1, 3, 5] and model.thresholds[0] < model.thresholds[1]
    )

    texts = [
        None,
        "",
        *(
            join_words(random_words(99, 30_000), [word] * 1500)
            for word in keywords.values()
        ),
    ]
    edge_cases_df = with_colliding_columns(
        create_partitioned_df(spark, [(None, text) for text in texts * 2]), "keep"
    )
    rows = grade_documents(edge_cases_df, model, min_grade=3).collect()
    rows_by_text = {row.text: row for row in rows}
    assert (
        len(rows) == 10
        and preserves_colliding_columns(rows)
        and rows_by_text[None].expected_grade == rows_by_text[""].expected_grade
    )
    assert [rows_by_text[text].expected_grade for text in texts[2:]] == pytest.approx(
        [1, 3, 5], abs=0.3
    )
    assert [rows_by_text[text].keep for text in texts[2:]] == [False, True, True]


@pytest.mark.parametrize(
    ("ratings", "wanted"), [([], (None, None, True)), ([(1, 0)], (0, 0, False))]
)
def test_handles_fewer_than_two_distinct_grades(spark, ratings, wanted):
    docs = create_partitioned_df(spark, [(1, "some text")])
    model = fit_quality_model(
        docs, create_partitioned_df(spark, ratings, RATINGS_SCHEMA)
    )
    assert grade_documents(docs, model, min_grade=1).first()[2:] == wanted
    assert (
        grade_documents(create_partitioned_df(spark, []), model, min_grade=1).collect()
        == []
    )
