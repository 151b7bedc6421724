"""Deterministic stratified holdouts, folds and samples based on the applicant ids and a seed.

Applicants are shuffled by ordering them on a seeded hash of their id. No random number generator is
involved, so row order, partitioning, other columns and task retries cannot change the result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.columns import APPLICANT_ID, TARGET
from riskframe.operators.ranking import with_positions
from riskframe.session import collect_bounded
from riskframe.settings import SplitSettings
from riskframe.sources.schemas import require_columns

_DIGEST_DIGITS = 32
_MAX_BUCKETS = 500_000


def digest(seed: int) -> Column:
    return F.md5(F.concat(F.col(APPLICANT_ID).cast("string"), F.lit(f":{seed}")))


@dataclass(frozen=True)
class _ClassCutoff:
    """The holdout size of one class and the sort key (digest, id) of its last holdout applicant."""

    target: int
    size: int
    last_digest: str
    last_id: int


@dataclass(frozen=True)
class Holdout:
    """An exactly stratified holdout, stored as one cutoff per class.

    Membership is a predicate on a row's id and target, so wide tables can be split without a join.
    """

    seed: int
    cuts: tuple[_ClassCutoff, ...]

    def contains(self) -> Column:
        sort_key = F.struct(
            digest(self.seed).alias("digest"),
            F.col(APPLICANT_ID).cast("long").alias("id"),
        )
        conditions = [
            F.col(TARGET).eqNullSafe(cutoff.target)
            & (
                sort_key
                <= F.expr(
                    f"struct('{cutoff.last_digest}' AS digest, {cutoff.last_id}L AS id)"
                )
            )
            for cutoff in self.cuts
        ]
        return reduce(or_, conditions, F.lit(False))

    def sample(self, applicants_df: DataFrame, size: int) -> DataFrame:
        """Return the first `size` holdout applicants, allocated across classes by the largest remainder method."""
        if size < 1:
            raise ValueError(f"The sample size must be at least 1, not {size}")
        holdout_size = sum(cutoff.size for cutoff in self.cuts)
        size = min(size, holdout_size)
        quotas = {
            cutoff.target: size * cutoff.size // holdout_size for cutoff in self.cuts
        }
        by_remainder = sorted(
            self.cuts,
            key=lambda cutoff: (-(size * cutoff.size % holdout_size), cutoff.target),
        )
        for cutoff in by_remainder[: size - sum(quotas.values())]:
            quotas[cutoff.target] += 1
        class_samples = [
            applicants_df.where(F.col(TARGET) == target)
            .orderBy(digest(self.seed), APPLICANT_ID)
            .limit(quota)
            for target, quota in quotas.items()
        ]
        return reduce(DataFrame.unionByName, class_samples, applicants_df.limit(0))


class _HashBucket(NamedTuple):
    """A digest `prefix` within one class, with its row count (`rows`) and the cutoff's 1-based rank in it (`place`)."""

    prefix: str
    rows: int
    place: int


def compute_stratified_holdout(
    applicants_df: DataFrame,
    split: SplitSettings = SplitSettings(),
    max_keys: int = 20_000,
) -> Holdout:
    """Find the holdout cutoff for each class without a global sort.

    Digests are uniformly distributed, so counting rows by digest prefix narrows down the cutoff quickly: one
    pass for millions of applicants, two for billions. Only the keys in the buckets containing the cutoffs, up to
    `max_keys`, are then collected to the driver.
    """
    require_columns(applicants_df.columns, [APPLICANT_ID, TARGET], "application_train")
    if not 0 < split.holdout_share < 1:
        raise ValueError(
            f"holdout_share must lie between 0 and 1, not {split.holdout_share}"
        )
    keys_df = applicants_df.select(
        TARGET, digest(split.seed).alias("digest"), APPLICANT_ID
    )

    def filter_to_buckets(buckets: Mapping[int, _HashBucket]) -> DataFrame:
        conditions = (
            F.col(TARGET).eqNullSafe(t) & F.col("digest").startswith(b.prefix)
            for t, b in buckets.items()
        )
        return keys_df.where(reduce(or_, conditions, F.lit(False)))

    prefix_length = 2
    counts = _count_prefixes(keys_df, prefix_length)
    share = Fraction(split.holdout_share).limit_denominator(1_000_000)
    sizes = {
        target: int(sum(prefix_counts.values()) * share + Fraction(1, 2))
        for target, prefix_counts in counts.items()
    }
    buckets = {
        target: _find_bucket(counts[target], size)
        for target, size in sizes.items()
        if size
    }
    while sum(bucket.rows for bucket in buckets.values()) > max(max_keys, len(buckets)):
        if prefix_length == _DIGEST_DIGITS:
            raise ValueError(
                f"Cannot split applications whose ids repeat over {max_keys:,} times"
            )
        prefix_length += 3
        counts = _count_prefixes(filter_to_buckets(buckets), prefix_length)
        buckets = {
            target: _find_bucket(counts[target], bucket.place)
            for target, bucket in buckets.items()
        }

    candidate_keys = filter_to_buckets(buckets).collect()
    cutoffs = (
        _ClassCutoff(
            target,
            sizes[target],
            *sorted(key[1:] for key in candidate_keys if key[0] == target)[
                bucket.place - 1
            ],
        )
        for target, bucket in buckets.items()
    )
    return Holdout(split.seed, tuple(cutoffs))


def _count_prefixes(
    keys_df: DataFrame, prefix_length: int
) -> dict[int, dict[str, int]]:
    counts_df = keys_df.groupBy(TARGET, F.substring("digest", 1, prefix_length)).count()
    counts: dict[int, dict[str, int]] = defaultdict(dict)
    for target, prefix, row_count in collect_bounded(
        counts_df, _MAX_BUCKETS, "digest buckets over all target values"
    ):
        counts[target][prefix] = row_count
    return counts


def _find_bucket(prefix_counts: Mapping[str, int], rank: int) -> _HashBucket:
    for prefix, row_count in sorted(prefix_counts.items()):
        if rank <= row_count:
            return _HashBucket(prefix, row_count, rank)
        rank -= row_count
    raise RuntimeError("The applications changed while they were being split")


def assign_folds(
    train_df: DataFrame, split: SplitSettings = SplitSettings()
) -> DataFrame:
    """Assign `cv_fold` and `tuning_fold` round-robin within each class, in digest order."""
    keys_df = train_df.select(APPLICANT_ID, TARGET, digest(split.seed).alias("digest"))
    row_index = F.col("position") - 1
    return with_positions(keys_df, [TARGET], ["digest", APPLICANT_ID]).select(
        APPLICANT_ID,
        TARGET,
        (row_index % split.cv_folds).cast("int").alias("cv_fold"),
        (row_index % split.tuning_folds).cast("int").alias("tuning_fold"),
    )
