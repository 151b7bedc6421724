"""Tests for champion model workflows, from a stored or newly trained model to its manifest and analyst tools."""

import numpy as np
import pytest

from riskframe.models import store
from riskframe.plans import champion, features, scoring
from riskframe.plans.publishing import MANIFEST
from riskframe.sources.outputs import Outputs
from tests.helpers import copy_tables


def test_model_card_raises_when_model_is_missing(spark, small_dir, tmp_path):
    with pytest.raises(store.MissingModelError):
        champion.champion_model_card(
            spark, copy_tables(small_dir, tmp_path, "application_train", "bureau")
        )


def test_model_comparison_falls_back_to_stored_trees_without_champion(
    spark, small_dir, tmp_path
):
    scoring.compare_saved_models(spark, small_dir, output_dir=str(tmp_path))
    outputs = Outputs(spark, str(tmp_path))
    alignment_df = outputs.read_report("score_alignment").select(
        "model_name", "matching_count", "aligned"
    )
    assert alignment_df.collect() == [("stored_linear", "100", "true")]
    assert (
        outputs.read_report("champion_costs")
        .where("model_name = 'stored_trees'")
        .count()
        == 91
    )
