"""SentencePiece encoding and decoding of a text column, in one scan and without a shuffle.

The model file is read through Spark, so it can be on any supported filesystem. Each Python worker
compiles it once into the transducers defined in the ``transducer`` module.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8

from tidetable.llm.piece_model import SPACE, PieceType, PieceModel
from tidetable.llm.tasks import add_columns
from tidetable.llm.transducer import Encoder

DEFAULT_MODEL = "piece_bpe_32k.model"
MAX_MODEL_BYTES = 32 << 20

# Keep slices small: encoding and decoding allocate several arrays with one entry per byte or token.
_SLICE_BYTES = 1 << 20
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode(df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Tokenize ``text`` without truncation, adding ``token_ids``, ``n_tokens`` and ``lossless``.

    ``lossless`` is true if decoding the ids reproduces the text. It is false if a character is
    normalized or unknown to the model, or if the text contains U+2581, which is read as a space.
    Control piece names such as ``<s>`` are treated as plain text, and invalid UTF-8 is read as
    U+FFFD. Empty text has no tokens; null text yields null in all three columns. Rows are encoded
    independently, and existing columns are kept unless they share an output column's name.
    ``model_path`` defaults to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory.
    """
    model = _broadcast_model(df.sparkSession, model_path)

    def encode_slice(texts: pa.Array) -> tuple:
        ids = _load_encoder(model.value)(texts)
        lossless = pc.equal(_load_decoder(model.value)(ids), texts)
        return ids, ids.value_lengths().cast(pa.int64()), lossless

    schema = "token_ids array<int>, n_tokens long, lossless boolean"
    return add_columns(df, make_valid_utf8("text"), encode_slice, schema, _SLICE_BYTES)


def decode(df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column.

    Control pieces produce no output. The unknown piece, null ids and out-of-vocabulary ids decode
    to the model's placeholder for unknown text, and each invalid UTF-8 byte decodes to U+FFFD. An
    empty list yields an empty string, and a null list yields null. Other columns are kept.
    """
    model = _broadcast_model(df.sparkSession, model_path)
    ids = col("token_ids").cast("array<long>")
    return add_columns(
        df,
        ids,
        lambda chunk: [_load_decoder(model.value)(chunk)],
        "decoded string",
        _SLICE_BYTES,
    )


class Decoder:
    """Decodes token ids to text by inverting the lexicon, which needs no path search."""

    def __init__(self, model: PieceModel) -> None:
        decoders = {
            PieceType.NORMAL: lambda text: text.replace(SPACE, " ").encode(),
            PieceType.BYTE: lambda text: bytes([int(text[1:-1], 16)]),
            PieceType.UNKNOWN: lambda _: model.unknown_surface.encode(),
            PieceType.CONTROL: lambda _: b"",
        }
        self._model = model
        self._surfaces = pa.array(
            [decoders[piece.kind](piece.text) for piece in model.pieces]
        )
        self._is_control = np.array(
            [piece.kind == PieceType.CONTROL for piece in model.pieces]
        )
        (self._unknown,) = model.ids_of(PieceType.UNKNOWN).values()

    def __call__(self, token_ids: pa.ListArray) -> pa.Array:
        ids = token_ids.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        rows = np.split(ids, np.cumsum(token_ids.value_lengths().fill_null(0)))[:-1]
        texts = [self._text(row)[self._added_spaces(row) :] for row in rows]
        return pc.if_else(token_ids.is_valid(), pa.array(texts, pa.string()), None)

    def _added_spaces(self, ids: np.ndarray) -> int:
        """Count the leading spaces inserted by the normalizer."""
        model, count = self._model, 0
        for piece in map(model.pieces.__getitem__, ids):
            if piece.kind == PieceType.CONTROL:
                continue
            count += piece.text.startswith(SPACE) and (
                model.dummy_prefix or model.squeeze_spaces
            )
            if not (model.squeeze_spaces and piece.text == SPACE):
                break
        return count

    def _text(self, ids: np.ndarray) -> str:
        """Decode ids to text, splitting at control pieces so no UTF-8 sequence spans one."""
        offsets = pa.array(
            [0, *np.flatnonzero(self._is_control[ids]), len(ids)], pa.int32()
        )
        segments = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._surfaces.take(ids)), b""
        )
        return "".join(map(_decode_utf8, segments.to_pylist()))


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE_PATTERN.sub("�", content.decode(errors="surrogateescape"))


def _broadcast_model(spark: SparkSession, path: str | None) -> Broadcast[bytes]:
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("pass model_path, or set TOKENIZER_DIR")
    path = path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL}"
    files_df = spark.read.format("binaryFile").load(path)
    rows = files_df.filter(col("length") <= MAX_MODEL_BYTES).select("content").take(2)
    if len(rows) != 1:
        raise ValueError(f"{path} must be one file of at most {MAX_MODEL_BYTES} bytes")
    content = bytes(rows[0].content)
    PieceModel.parse(content)
    return spark.sparkContext.broadcast(content)


@lru_cache(maxsize=1)
def _model(content: bytes) -> PieceModel:
    return PieceModel.parse(content)


@lru_cache(maxsize=1)
def _load_encoder(content: bytes) -> Encoder:
    return Encoder(_model(content))


@lru_cache(maxsize=1)
def _load_decoder(content: bytes) -> Decoder:
    return Decoder(_model(content))
