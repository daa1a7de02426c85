"""Test the encoder and decoder transducers against the SentencePiece library."""

from __future__ import annotations

import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.comparing import get_physical_plan
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tidetable.llm import transducer
from tidetable.llm.piece_model import PieceType, PieceModel
from tidetable.llm.queries import tokenized_documents
from tidetable.llm.tokenization import DEFAULT_MODEL, Decoder, decode, encode
from tidetable.llm.transducer import Encoder

EDGE_CASE_CHARS = "abcdehinrst  \n\t▁<>s/0x1Aé́ßﬁＡ①梦😀\x00 　"
TEXT_STRATEGY = st.one_of(st.text(EDGE_CASE_CHARS, max_size=60), st.text(max_size=30))


def field(field_number: int, payload: bytes) -> bytes:
    size, length_prefix = len(payload), b""
    while size >= 0x80:
        size, length_prefix = size >> 7, length_prefix + bytes([size & 0x7F | 0x80])
    return bytes([field_number << 3 | 2]) + length_prefix + bytes([size]) + payload


def encode_piece(text: str, score: float, piece_type: PieceType) -> bytes:
    payload = (
        field(1, text.encode())
        + b"\x15"
        + struct.pack("<f", score)
        + bytes([0x18, piece_type])
    )
    return field(1, payload)


def published_model() -> bytes:
    return (Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL).read_bytes()


def unigram_model() -> bytes:
    """Build a synthetic model with random scores, Unicode normalization and no byte fallback."""
    rng = random.Random(1)
    vocabulary = {*"▁abcdehinrstfA1"} | {
        rng.choice(["", "▁"]) + "".join(rng.sample("abcdehinrst", rng.randint(2, 4)))
        for _ in range(400)
    }
    pieces = [
        encode_piece("<unk>", 0, PieceType.UNKNOWN),
        encode_piece("<s>", 0, PieceType.CONTROL),
    ]
    pieces += [
        encode_piece(text, -rng.uniform(2, 12), PieceType.NORMAL)
        for text in sorted({*vocabulary, "a▁b"})
    ]
    normalizer = SentencePieceNormalizer(
        rule_name="nmt_nfkc",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    return b"".join(pieces) + normalizer.serialized_model_proto()


@pytest.fixture(scope="module", params=[published_model, unigram_model])
def compiled(request):
    model_proto = request.param()
    model = PieceModel.parse(model_proto)
    return (
        Encoder(model),
        Decoder(model),
        SentencePieceProcessor(model_proto=model_proto),
    )


@settings(max_examples=600, deadline=None, derandomize=True)
@given(
    texts=st.lists(TEXT_STRATEGY, max_size=6), array_from=st.sampled_from([0, 10**6])
)
def test_shortest_path_encoding_matches_sentencepiece(compiled, texts, array_from):
    encoder, _, reference = compiled
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(transducer, "_STATES_AT_ONCE", 50)
        patch.setattr(transducer, "_ARCS_WORTH_AN_ARRAY", array_from)
        assert encoder(pa.array(texts, pa.string())).to_pylist() == [
            *map(reference.encode, texts)
        ]


@pytest.mark.parametrize(
    ("limit", "value"), [("CACHED_WORD_BYTES", 9_000), ("_CACHED_GROUPS", 40)]
)
def test_token_ids_are_independent_of_word_cache_contents(
    compiled, monkeypatch, limit, value
):
    encoder, _, reference = compiled
    monkeypatch.setattr(transducer, "_GROUP_BYTES", 64)
    monkeypatch.setattr(transducer, limit, value)
    for seed in range(12):
        texts = [
            generate_text(seed + 1, 80),
            "",
            "ab" * (90 + seed),
            generate_text(seed, 80),
        ]
        assert encoder(pa.array(texts)).to_pylist() == [*map(reference.encode, texts)]


@settings(max_examples=500, deadline=None, derandomize=True)
@given(data=st.data())
def test_decoding_arbitrary_ids_matches_sentencepiece(compiled, data):
    _, decoder, reference = compiled
    special_ids = [0, 1, reference.piece_to_id("▁")]
    id_strategy = st.one_of(
        st.sampled_from(special_ids),
        st.integers(0, 300),
        st.integers(0, len(reference) - 1),
    )
    ids = data.draw(st.lists(id_strategy, max_size=8))
    assert decoder(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [
        reference.decode(ids)
    ]


def test_rejects_models_with_user_defined_pieces():
    with pytest.raises(ValueError, match="user-defined"):
        PieceModel.parse(
            unigram_model() + encode_piece("<mask>", 0, PieceType.USER_DEFINED)
        )


def test_document_token_ids_match_sentencepiece(spark, small_dir):
    reference = SentencePieceProcessor(model_proto=published_model())
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(small_dir, "documents")
    }
    tokenized_df = tokenized_documents(spark, small_dir)
    rows = tokenized_df.collect()
    assert {row.doc_id: row.token_ids for row in rows} == {
        doc_id: reference.encode(text) for doc_id, text in texts.items()
    }
    assert all(row.lossless and row.n_tokens == len(row.token_ids) for row in rows)
    assert "Exchange" not in get_physical_plan(tokenized_df)


def test_encodes_and_decodes_edge_case_rows(spark):
    reference = SentencePieceProcessor(model_proto=published_model())
    texts = [
        None,
        "",
        " ",
        "<s>",
        "a▁b",
        "same",
        "same",
        generate_text(1, 60_000),
        "ab" * 100_000,
    ]
    input_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts])
    )
    rows = decode(encode(input_df.withColumn("n_tokens", lit("stale")))).collect()
    assert [row.token_ids for row in rows] == [None, *map(reference.encode, texts[1:])]
    assert [row.decoded for row in rows] == [
        text and text.replace("▁", " ") for text in texts
    ]
    assert [row.lossless for row in rows] == [
        None,
        True,
        True,
        True,
        False,
        True,
        True,
        True,
        True,
    ]
    assert [row.n_tokens for row in rows[:2]] == [None, 0]
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    assert decode(encode(documents(spark, []))).collect() == []


def test_invalid_ids_and_bytes_decode_to_placeholders(spark):
    invalid_ids_df = spark.createDataFrame(
        [([None, -1, 10**12],), ([3 + 0xFF],)], "token_ids array<long>"
    )
    assert [row.decoded for row in decode(invalid_ids_df).collect()] == [" ⁇ " * 3, "�"]
    invalid_utf8_df = spark.sql("SELECT string(X'61FF') AS text")
    assert decode(encode(invalid_utf8_df)).select("decoded").first().decoded == "a�"
