import numpy as np
import pytest

from riskframe.llm import gru
from riskframe.llm.language import fit_language_model, identify_language
from riskframe.llm.queries import predicted_languages, read_table
from tests.llm.corpus import (
    preserves_colliding_columns,
    create_partitioned_df,
    with_colliding_columns,
)

SCHEMA = "doc_id long, text string, lang string"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.GRUParams(
        *(weights.astype(float) for weights in gru.init_network(3, 4, rng))
    )
    windows = rng.integers(5, size=(7, 6))
    mask = rng.random((7, 6)) < 0.8
    labels = np.arange(6) % 3

    def loss(params: gru.GRUParams) -> float:
        return -np.log(
            gru.predict_position_probabilities(params, windows)[
                :, labels, np.arange(6)
            ][mask]
        ).mean()

    for name, gradient in (
        gru.compute_gradients(network, windows, mask, labels)._asdict().items()
    ):
        perturbation = 1e-6 * rng.normal(size=gradient.shape)
        loss_plus, loss_minus = (
            loss(
                network._replace(**{name: getattr(network, name) + sign * perturbation})
            )
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-5
        )


def test_prediction_uses_byte_order_and_full_text(spark):
    # Two synthetic languages share the same letters, so only a sequence model can distinguish them.
    training_rows = [
        (1, "abc " * 200, "up"),
        (2, "cba " * 200, "down"),
        (3, None, "none"),
        (4, "abc", None),
        (5, "1", "x"),
    ]
    model = fit_language_model(
        create_partitioned_df(spark, training_rows, SCHEMA), steps=60
    )
    assert model.languages == ("down", "up")

    texts = [
        None,
        "",
        "12 + 34",
        "ABC abc",
        "cba cba",
        "cba cba",
        "abc " * 20_000 + "cba " * 60_000,
    ]
    docs = with_colliding_columns(
        create_partitioned_df(spark, [(None, text, "up") for text in texts], SCHEMA),
        "score",
    )
    rows = identify_language(docs, model).collect()
    rows_by_text = {row.text: row for row in rows}
    assert len(rows) == len(texts) and preserves_colliding_columns(rows)
    assert [rows_by_text[text].lang_pred for text in texts] == [
        "und",
        "und",
        "und",
        "up",
        "down",
        "down",
        "down",
    ]
    assert rows_by_text[None].score == 0 and rows_by_text[
        texts[-1]
    ].lang_shares == pytest.approx([0.75, 0.25], abs=0.02)


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_language_model(create_partitioned_df(spark, [], SCHEMA))
    assert (
        identify_language(create_partitioned_df(spark, [(1, "abc")]), model)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_language(create_partitioned_df(spark, []), model).collect() == []


def test_held_out_accuracy_on_sample_corpus(spark, medium_dir):
    predictions_df = predicted_languages(spark, medium_dir).join(
        read_table(spark, medium_dir, "documents"), "doc_id"
    )
    held_out = (
        predictions_df.where("held_out AND lang_pred != 'und'")
        .select("lang", "lang_pred", "score")
        .collect()
    )
    assert len(held_out) > 200 and all(0 <= row.score <= 1 for row in held_out)
    assert np.mean([row.lang == row.lang_pred for row in held_out]) > 0.97
