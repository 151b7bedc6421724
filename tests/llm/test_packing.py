import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskframe.llm.packing import assemble_sequences, pack_documents
from riskframe.llm.queries import packed_pieces, resolve_tokenizer_path
from riskframe.llm.tokenizing import make_encoder
from tests.llm.corpus import (
    random_words,
    create_partitioned_df,
    join_words,
    with_colliding_columns,
)

TEXT_FRAGMENTS = st.sampled_from(
    [*" \n\t\x1c\x85  　a1é'!漢😀", " ", "the", "'s", "<|endoftext|>"]
)


def load_reference_encoder(path: str):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_tokenizers_library(name):
    path = Path(resolve_tokenizer_path()).with_name(name)
    encode = make_encoder(path.read_text(encoding="utf-8"))
    reference_encode = load_reference_encoder(str(path))

    @settings(deadline=None, database=None, max_examples=300)
    @given(
        st.lists(
            st.none()
            | st.text(max_size=8)
            | st.lists(TEXT_FRAGMENTS, max_size=12).map("".join),
            max_size=5,
        )
    )
    def assert_matches_reference(texts):
        assert encode(pa.array(texts, pa.string())).to_pylist() == [
            reference_encode(text) for text in texts
        ]

    assert_matches_reference()


def test_sequences_contain_each_token_once_in_order(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, join_words(random_words(0, 5000))),
        (4, "twice"),
        (4, "twice"),
        (None, "no id"),
    ]
    pieces = pack_documents(
        with_colliding_columns(create_partitioned_df(spark, rows), "ids"),
        resolve_tokenizer_path(),
        sequence_length=100,
    )
    sequences = assemble_sequences(pieces, 100).orderBy("sequence_id").collect()
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert {row.n_tokens for row in sequences[:-1]} == {100}

    reconstructed = []
    for row in sequences:
        for piece in row.boundaries:
            if piece.start == 0:
                reconstructed.append((piece.doc_id, []))
            assert (piece.doc_id, piece.start) == (
                reconstructed[-1][0],
                len(reconstructed[-1][1]),
            )
            reconstructed[-1][1].extend(
                unpack_token_ids(row.ids)[piece.offset : piece.offset + piece.length]
            )
    encode = load_reference_encoder(resolve_tokenizer_path())
    assert sorted(reconstructed, key=str) == sorted(
        ((doc_id, encode(text) + [1]) for doc_id, text in rows), key=str
    )


@pytest.mark.parametrize(
    ("count", "wanted"), [(0, []), (3, [[1, 1, 1, 9, 9, 9, 9, 9]]), (4, [[1, 1, 1, 1]])]
)
def test_padding_skips_power_of_two_lengths(spark, count, wanted):
    pieces = pack_documents(
        create_partitioned_df(spark, [(n, "") for n in range(count)]),
        resolve_tokenizer_path(),
        sequence_length=8,
    )
    assert [
        unpack_token_ids(row.ids)
        for row in assemble_sequences(pieces, 8, pad_id=9).collect()
    ] == wanted


def test_sample_corpus_checksums_match_reference(spark, small_dir):
    encode = load_reference_encoder(resolve_tokenizer_path())
    docs = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    ids_by_doc = {
        doc["doc_id"]: np.array(encode(doc["text"]) + [1], "<u4") for doc in docs
    }
    tokens_seen, position = defaultdict(int), 0
    for piece in (
        packed_pieces(spark, small_dir).orderBy("sequence_id", "offset").collect()
    ):
        assert (piece.sequence_id, piece.offset) == divmod(position, 2048)
        assert (piece.start, piece.doc_tokens) == (
            tokens_seen[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
        tokens_seen[piece.doc_id] += piece.length
        position += piece.length
    assert tokens_seen == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
