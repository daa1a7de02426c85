"""Tokenize batches of text into integer word IDs."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class Words:
    """A tokenized batch: a flat array of ``vocabulary`` indices and a word count per text."""

    ids: np.ndarray
    counts: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = b"") -> Words:
        """Lowercase A-Z and split on ASCII whitespace and ``separators``. Nulls yield no words."""
        lowered = pc.ascii_lower(texts.fill_null(""))
        validity, offsets, data = lowered.buffers()
        to_spaces = bytes.maketrans(separators, b" " * len(separators))
        buffers = [
            validity,
            offsets,
            pa.py_buffer(data.to_pybytes().translate(to_spaces)),
        ]
        cleaned = pa.Array.from_buffers(
            lowered.type, len(lowered), buffers, offset=lowered.offset
        )
        tokens = pc.ascii_split_whitespace(cleaned)
        is_word = pc.not_equal(tokens.flatten(), "")
        text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        encoded = tokens.flatten().filter(is_word).dictionary_encode()
        return cls(
            encoded.indices.to_numpy(),
            np.bincount(text_indices, minlength=len(texts)),
            encoded.dictionary.cast(pa.binary()),
        )


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments (exclusive prefix sum of ``lengths``)."""
    return np.cumsum(lengths) - lengths


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - start_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )
