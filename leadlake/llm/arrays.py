"""NumPy and Arrow helpers shared by the Python tasks of several operators."""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes per batch. Its working memory is tens of times larger.
BATCH_BYTES = 4 << 20

# A word is a run of ASCII letters, digits and non-ASCII characters.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_IS_WORD_BYTE = bytes(byte not in _SEPARATORS for byte in range(256))
_LOWERCASE_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows into consecutive slices that each fit ``target_size``, excluding their last row.

    Always yields at least one slice, so that results can be concatenated.
    """
    batch_ids = lengths_to_offsets(sizes)[:-1] // target_size
    boundaries = (np.flatnonzero(np.diff(batch_ids)) + 1).tolist()
    return (slice(start, end) for start, end in pairwise([0, *boundaries, len(sizes)]))


def text_batches(texts: pa.Array, target_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Batch whole texts into slices of about ``target_bytes``, regardless of Spark's batch size."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes)


def split_words(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Return a flat array of words, with A-Z lowercased, and each text's offsets into it.

    Null texts produce no words. Avoids allocating a Python object per word.
    """
    raw_texts = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    joined = b" ".join([b"", *raw_texts, b""])
    word_mask = np.frombuffer(joined.translate(_IS_WORD_BYTE), np.bool_)
    boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1])
    starts, ends = boundaries[::2], boundaries[1::2]
    words = pa.StringArray.from_buffers(
        len(starts),
        pa.py_buffer(lengths_to_offsets(ends - starts).astype(np.int32)),
        pa.py_buffer(joined.translate(_LOWERCASE_TABLE, _SEPARATORS)),
    )
    return words, np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in raw_texts])
    )
