"""Batch tokenization using any tokenizer file from the `tokenizers` library."""

from __future__ import annotations

import json
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from riskframe.llm.batches import counts_to_offsets, to_binary_array, to_text_buffer

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_MAX_CACHED_WORDS = 1_000_000
# Pre-tokenization regex that byte-level BPE applies before merging.
_BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that a byte-level vocabulary maps to their own code point. The rest map to code points starting at 256.
_PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
# Lookup table for a superset of the UTF-8 lead bytes of all whitespace characters.
_IS_WHITESPACE_LEAD_BYTE = np.isin(np.arange(256), [*range(33), 0xC2, 0xE1, 0xE2, 0xE3])


def make_encoder(tokenizer_json: str) -> Callable[[pa.Array], pa.ListArray]:
    """Build a function that encodes texts to token ids, given the contents of a tokenizer file.

    No special tokens are added, and any that appear in the input are encoded as plain text. A null text is encoded
    as an empty list.
    """
    config = json.loads(tokenizer_json)
    if _is_plain_byte_level(config):
        return _CachedBPEEncoder(config)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: pa.Array) -> pa.ListArray:
        encodings = tokenizer.encode_batch_fast(
            texts.fill_null("").to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)

    return encode


def _is_plain_byte_level(config: dict) -> bool:
    """Check whether `config` describes byte-level BPE on unmodified text, with token ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    options = (
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    if config["normalizer"] or pre_tokenizer["add_prefix_space"] or any(options):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merged_ids == list(range(256, 256 + len(merged_ids))) and all(
        t["special"] for t in config["added_tokens"]
    )


class _CachedBPEEncoder:
    """Byte-pair encoder that caches token ids so each distinct word is encoded only once.

    A space followed by a non-whitespace character always starts a new token. Texts are split into words at these
    boundaries, and each word's token ids are looked up in a bounded cache.
    """

    def __init__(self, config: dict) -> None:
        non_printable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        code_point_to_byte = {
            256 + i: byte for i, byte in enumerate(non_printable_bytes)
        }
        vocab_size = 256 + len(config["model"]["merges"])
        vocabulary = config["model"]["vocab"].items()
        ranks = {
            token.translate(code_point_to_byte).encode("latin-1"): rank
            for token, rank in vocabulary
            if rank < vocab_size
        }
        self._merger = tiktoken.Encoding(
            "words",
            pat_str=_BYTE_LEVEL_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._token_bytes = np.array(
            [len(token) for token in sorted(ranks, key=ranks.get)]
        )
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = to_text_buffer(texts)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        is_boundary[
            spaces[
                ~(_IS_WHITESPACE_LEAD_BYTE[data[spaces + 1]] | is_boundary[spaces + 1])
            ]
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(boundaries, offsets)), ids.values
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        is_new = cache_indices < 0
        cache_indices[is_new] = len(self._words) + np.arange(is_new.sum())
        new_words = words.filter(is_new)
        ids = pa.concat_arrays([self._ids, self._merge(new_words)])
        if len(ids) <= _MAX_CACHED_WORDS:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_indices)

    def _merge(self, words: pa.Array) -> pa.ListArray:
        """Encode `words`, batching each word that starts with a token boundary into the previous word's call."""
        data, offsets = to_text_buffer(words)
        starts = offsets[:-1]
        second_bytes = data.take(starts + 1, mode="clip")
        starts_at_boundary = (
            (data[starts] == ord(" "))
            & (np.diff(offsets) > 1)
            & ~_IS_WHITESPACE_LEAD_BYTE[second_bytes]
        )
        segments = to_binary_array(
            data, np.concatenate([[0], starts[~starts_at_boundary], offsets[-1:]])
        ).cast(pa.string())
        encode = self._merger.encode_to_numpy
        ids = np.concatenate(
            [encode(text, disallowed_special=()) for text in segments.to_pylist()]
        )
        token_offsets = np.searchsorted(
            counts_to_offsets(self._token_bytes[ids]), offsets
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)
