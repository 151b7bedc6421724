import hashlib
from collections import Counter

import pytest

from riskframe.operators.splits import assign_folds, compute_stratified_holdout
from riskframe.plans.features import stratified_folds, stratified_holdout_split
from riskframe.settings import SplitSettings
from tests.helpers import collect_by_key

IDS_BY_CLASS = {
    0: range(-500, 2503),
    1: range(10**12, 10**12 + 252),
    2: range(9000, 9002),
}


@pytest.fixture(scope="module")
def applicants(spark):
    rows = [(key, target) for target, keys in IDS_BY_CLASS.items() for key in keys]
    return spark.createDataFrame(rows, "sk_id_curr long, target int")


def first(target, count, seed=42):
    return set(
        sorted(
            IDS_BY_CLASS[target],
            key=lambda key: hashlib.md5(f"{key}:{seed}".encode()).hexdigest(),
        )[:count]
    )


@pytest.mark.parametrize(("seed", "max_keys"), [(42, 20_000), (42, 1), (7, 20_000)])
def test_holdout_is_first_20_percent_of_each_class_in_hash_order(
    applicants, seed, max_keys
):
    holdout = compute_stratified_holdout(applicants, SplitSettings(seed=seed), max_keys)
    assert set(
        collect_by_key(applicants.where(holdout.contains()), "sk_id_curr")
    ) == first(0, 601, seed) | first(1, 50, seed)


def test_holdout_sample_uses_largest_remainder_allocation(applicants):
    holdout = compute_stratified_holdout(applicants)
    assert set(collect_by_key(holdout.sample(applicants, 100), "sk_id_curr")) == first(
        0, 92
    ) | first(1, 8)
    assert holdout.sample(applicants, 5000).count() == 651


def test_holdout_is_empty_with_too_few_applicants(applicants):
    small_class_df = applicants.where("target = 2")
    holdout = compute_stratified_holdout(small_class_df)
    assert (
        small_class_df.where(holdout.contains()).count()
        == holdout.sample(small_class_df, 10).count()
        == 0
    )


def test_folds_are_balanced_shuffled_and_independent_of_row_order(applicants):
    folds = collect_by_key(assign_folds(applicants), "sk_id_curr")
    assert folds == collect_by_key(
        assign_folds(applicants.orderBy("sk_id_curr", ascending=False).repartition(7)),
        "sk_id_curr",
    )
    for column, num_folds in (("cv_fold", 5), ("tuning_fold", 3)):
        for keys in IDS_BY_CLASS.values():
            fold_sizes = Counter(folds[key][column] for key in keys)
            assert (
                max(fold_sizes.values())
                - min(fold_sizes[fold] for fold in range(num_folds))
                <= 1
            )
        assert {folds[key][column] for key in range(0, 300, 15)} == set(
            range(num_folds)
        )


def test_folds_are_assigned_only_to_training_applicants(spark, awkward_dir):
    train_df = stratified_holdout_split(spark, awkward_dir).where(
        "split_name = 'train'"
    )
    assert set(
        collect_by_key(stratified_folds(spark, awkward_dir), "sk_id_curr")
    ) == set(collect_by_key(train_df, "sk_id_curr"))
