"""Locality-sensitive hashing for edit distance (Chakraborty, Goldenberg and Koucky, 2016).

A random walk emits the symbol at its pointer, then advances or stays based on a random bit determined by the step and
the symbol. Two walks misaligned by an edit drift randomly until they resynchronize, so a small edit distance maps to a
small Hamming distance. An LSH key samples the output at a few steps, and each repetition has its own random bits and
sampled steps.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from riskframe.llm.words import mix64

SAMPLED_STEPS = 3
_SIMULATION_TRIALS = 400
_REPETITIONS_PER_BATCH = 16


class RandomWalks(NamedTuple):
    """Random multipliers of shape (steps, repetitions). `samples` is zero at steps excluded from a repetition's key."""

    coins: np.ndarray
    samples: np.ndarray

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return LSH keys of shape (windows, repetitions). Each input row holds hashed symbols, zero-padded."""
        n_windows, length = windows.shape
        flat_symbols = np.pad(windows, ((0, 0), (0, len(self.coins) - length))).ravel()
        pointers = np.repeat(
            np.arange(n_windows)[:, None] * len(self.coins), self.coins.shape[1], axis=1
        )
        keys = np.zeros(pointers.shape, np.uint64)
        for advance_multipliers, key_multipliers in zip(self.coins, self.samples):
            symbols = flat_symbols.take(pointers)
            keys += symbols * key_multipliers
            pointers += (symbols * advance_multipliers).view(np.int64) < 0
        return keys


def generate_walks(
    length: int, repetitions: int, rng: np.random.Generator
) -> RandomWalks:
    """Generate walks of `2 * length` steps, the expected number needed to consume all symbols."""
    shape = 2 * length, repetitions
    is_sampled = rng.random(shape).argsort(axis=0) < SAMPLED_STEPS
    return RandomWalks(
        _random_odd_integers(shape, rng), _random_odd_integers(shape, rng) * is_sampled
    )


def generate_walks_for_recall(
    length: int, n_edits: int, recall: float, seed: int
) -> RandomWalks:
    """Add repetitions until `recall` of simulated copies with `n_edits` random edits share a key with the original."""
    rng = np.random.default_rng([seed, length])
    originals = mix64(_random_odd_integers((_SIMULATION_TRIALS, length), rng))
    edited = _apply_random_edits(originals, n_edits, rng)
    walk_batches = []
    while not walk_batches or len(edited) > (1 - recall) * _SIMULATION_TRIALS:
        walk_batches.append(generate_walks(length, _REPETITIONS_PER_BATCH, rng))
        original_keys, edited_keys = np.split(
            walk_batches[-1].keys(np.concatenate([originals, edited])), 2
        )
        is_unmatched = ((original_keys != edited_keys) | (original_keys == 0)).all(
            axis=1
        )
        originals = originals[is_unmatched]
        edited = edited[is_unmatched]
    return RandomWalks(
        *(np.concatenate(arrays, axis=1) for arrays in zip(*walk_batches))
    )


def _apply_random_edits(
    windows: np.ndarray, n_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply `n_edits` random insertions, substitutions or deletions to each row, padding with random symbols."""
    n_windows, length = windows.shape
    windows = np.concatenate(
        [windows, _random_odd_integers((n_windows, n_edits), rng)], axis=1
    )
    columns = np.arange(length + n_edits)
    rows = np.arange(n_windows)[:, None]
    for _ in range(n_edits):
        pos = rng.integers(length, size=(n_windows, 1))
        shift = rng.integers(-1, 2, size=(n_windows, 1))
        windows = windows[
            rows, np.clip(columns + shift * (columns >= pos), 0, columns[-1])
        ]
        windows[rows, pos] = np.where(
            shift <= 0, _random_odd_integers((n_windows, 1), rng), windows[rows, pos]
        )
    return windows[:, :length]


def _random_odd_integers(
    shape: tuple[int, int], rng: np.random.Generator
) -> np.ndarray:
    return rng.integers(2**64, size=shape, dtype=np.uint64) | np.uint64(1)
