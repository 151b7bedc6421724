"""Vectorised tokenisation, shingling and minimizer selection for batches of texts, using 64-bit hashes."""

from __future__ import annotations

import string
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from riskframe.llm.batches import (
    run_start_mask,
    counts_to_offsets,
    concat_ranges,
    to_text_buffer,
)

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)
_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_LONG_WORD_BYTES = 48
_SPACE = ord(" ")


def _make_translation_table(separators: str) -> bytes:
    from_chars = string.ascii_uppercase + separators
    to_chars = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(from_chars.encode(), to_chars.encode())


_WHITESPACE_TABLE = _make_translation_table(string.whitespace)
_PUNCTUATION_TABLE = _make_translation_table(string.whitespace + string.punctuation)


class WordBatch(NamedTuple):
    """Tokenised texts. Text `i` has words `offsets[i]:offsets[i + 1]`; `starts` and `ends` index into `data`."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    data: bytes


class HashBatch(NamedTuple):
    """A ragged array of hashes. Text `i` has the hashes `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    def rows(self) -> list[np.ndarray]:
        return [
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        ]

    def where(self, mask: np.ndarray) -> HashBatch:
        indices = np.flatnonzero(mask)
        return HashBatch(self.values[indices], np.searchsorted(indices, self.offsets))

    def ordered(self) -> HashBatch:
        result = HashBatch(self.values.copy(), self.offsets)
        for row in result.rows():
            row.sort()
        return result

    def distinct(self) -> HashBatch:
        """Sort and deduplicate the hashes of each text."""
        sorted_batch = self.ordered()
        is_first = np.append(run_start_mask(sorted_batch.values), True)
        is_first[self.offsets] = True
        return sorted_batch.where(is_first[:-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers in which each input bit affects all outputs."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 that starts at each byte offset, zero-padded at the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def split_words(column: pa.Array) -> WordBatch:
    """Tokenise on ASCII whitespace, lowercasing only A-Z."""
    return _split_and_hash(column, _WHITESPACE_TABLE)


def split_normalised_words(column: pa.Array) -> WordBatch:
    """Lowercase the text, then tokenise on ASCII whitespace and punctuation."""
    return _split_and_hash(pc.utf8_lower(column), _PUNCTUATION_TABLE)


def _split_and_hash(column: pa.Array, translation_table: bytes) -> WordBatch:
    texts = to_text_buffer(column)
    data = texts.data.tobytes()
    offsets = texts.offsets
    normalised = data.translate(translation_table)
    in_word = np.frombuffer(normalised, np.uint8) != _SPACE
    continues_word = np.zeros(len(in_word) + 1, bool)
    np.logical_and(in_word[:-1], in_word[1:], out=continues_word[1:-1])
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word > continues_word[:-1])
    ends = np.flatnonzero(in_word > continues_word[1:]) + 1
    return WordBatch(
        _hash_words(normalised, starts, ends - starts),
        starts,
        ends,
        np.searchsorted(starts, offsets),
        data,
    )


def _hash_words(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    blocks = sliding_uint64_view(data)
    hashes = mix64(
        (blocks[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        next_block = (
            blocks[starts[pending] + offset]
            & _PREFIX_MASKS[np.minimum(lengths[pending] - offset, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ next_block)
        pending = pending[lengths[pending] > offset + 8]
    hashes[pending] = [
        xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
        for i in pending
    ]
    return hashes


def hash_prefixes(words: WordBatch, length: int) -> HashBatch:
    """Hash the first `length` bytes (at most 8) of each word, skipping shorter words."""
    hashes = mix64(
        sliding_uint64_view(words.data)[words.starts] & _PREFIX_MASKS[length]
    )
    return HashBatch(hashes, words.offsets).where(words.ends - words.starts >= length)


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every `width` consecutive hashes as a polynomial in `GOLDEN_RATIO_64`, computed by repeated doubling."""
    combined, span = hashes, 1
    for bit in f"{width:b}"[1:]:
        combined = (
            combined[:-span] * np.uint64(pow(int(GOLDEN_RATIO_64), span, 1 << 64))
            + combined[span:]
        )
        span *= 2
        if bit == "1":
            combined = combined[:-1] * GOLDEN_RATIO_64 + hashes[span:]
            span += 1
    return mix64(combined)


def shingles(words: WordBatch, width: int) -> HashBatch:
    """Hash each text's `width`-word shingles in order. A shorter text gives one shingle, or none if it has no words."""
    word_counts = np.diff(words.offsets)
    padded_offsets = counts_to_offsets(word_counts + width - 1)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes
    counts = np.maximum(word_counts - width + 1, word_counts > 0)
    return HashBatch(
        hash_ngrams(padded, width)[concat_ranges(padded_offsets[:-1], counts)],
        counts_to_offsets(counts),
    )


def sliding_window_argmin(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window, comparing the upper 32 bits and taking the first on ties.

    The choice depends only on a window's contents, so identical windows select the same minimizer at any position.
    """
    minima = (hashes & ~_LOW_32_MASK) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < window:
        step = min(span, window - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    return (minima & _LOW_32_MASK).view(np.int64)
