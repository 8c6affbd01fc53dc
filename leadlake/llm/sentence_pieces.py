"""SentencePiece encoding and decoding, using a lookup table of distinct chunks to encode.

SentencePiece replaces each space with a marker, and no piece spans a word and the following marker.
A text can therefore be split into chunks (a run of markers plus the next word) that are tokenized
independently. Spark finds the distinct chunks in the corpus and segments each one once. Texts are
then encoded by looking up their chunks in order, and are never shuffled.

The lookup table is broadcast, so it holds only the most frequent chunks. Each task segments the
remaining distinct chunks in its batch. The token ids match those of the sentencepiece library.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import struct
from collections.abc import Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.llm.arrays import BATCH_BYTES, lengths_to_offsets, text_batches
from leadlake.session import stage

MODEL_FILE = "piece_bpe_32k.model"
MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# Enum values used in the model file for piece types and the BPE model type.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
BPE_MODEL_TYPE = 2

# Limits on the chunk count and on bytes per chunk. Together they bound the broadcast size.
MAX_BROADCAST_CHUNKS = 500_000
MAX_BROADCAST_CHUNK_BYTES = 40
# Round-based merging is quadratic in chunk length, so longer chunks use a heap instead.
ROUND_CHARACTERS = 128
NO_MERGE = np.iinfo(np.int32).max

_INVALID_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}")


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


class ChunkTable(NamedTuple):
    chunks: pa.BinaryArray
    ids: pa.ListArray


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a Protocol Buffers message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        start = pos
        while message[pos] & 0x80:
            pos += 1
        pos += 1
        return sum((byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:pos]))

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[pos : pos + size]
            pos += size


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8 with one U+FFFD per invalid byte, rather than Python's one per sequence."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(_INVALID_BYTES)


def split_chunks(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return the chunks of all texts, with markers as spaces, and each text's offset into them."""
    raw = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    prefixed = [
        b" " + text.replace(MARKER.encode(), b" ") if text else b"" for text in raw
    ]
    joined = b"".join(prefixed)
    text_offsets = lengths_to_offsets([len(text) for text in prefixed])
    is_marker = np.frombuffer(joined, np.uint8) == ord(" ")
    is_boundary = np.zeros(len(joined) + 1, np.bool_)
    is_boundary[1:-1] = is_marker[1:] & ~is_marker[:-1]
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    buffers = [None, pa.py_buffer(chunk_offsets), pa.py_buffer(joined)]
    chunks = pa.Array.from_buffers(pa.binary(), len(chunk_offsets) - 1, buffers)
    return chunks, np.searchsorted(chunk_offsets, text_offsets)


class PieceModel:
    """A byte-pair model with byte fallback that marks a text's start and keeps all its spaces."""

    def __init__(
        self, pieces: Sequence[Piece], begin_id: int, end_id: int, unknown_text: str
    ):
        self.size = len(pieces)
        self.begin_id = begin_id
        self.end_id = end_id
        self.kinds = np.array([piece.kind for piece in pieces], np.int8)
        self.byte_ids = np.flatnonzero(self.kinds == BYTE)
        if len(self.byte_ids) != 256 or set(self.kinds.tolist()) - {
            NORMAL,
            UNKNOWN,
            CONTROL,
            BYTE,
        }:
            raise ValueError(
                "the model needs byte fallback, and no user-defined or unused piece"
            )
        if any(MARKER in piece.text.lstrip(MARKER) for piece in pieces):
            raise ValueError(
                "the model has pieces that cross from one word into the next"
            )

        piece_texts = [piece.text.replace(MARKER, " ") for piece in pieces]
        overrides = {UNKNOWN: unknown_text, CONTROL: ""}
        surfaces = [
            overrides.get(p.kind, text).encode() for p, text in zip(pieces, piece_texts)
        ]
        for byte, piece_id in enumerate(self.byte_ids):
            surfaces[piece_id] = bytes([byte])
        self.surfaces = pa.array(surfaces, pa.binary())

        # A symbol is a piece id, or vocab size + code point for an out-of-vocabulary character.
        vocab = {piece_texts[i]: i for i in np.flatnonzero(self.kinds == NORMAL)}
        symbols = {
            char: self.size + ord(char) for text in vocab for char in text
        } | vocab
        self.characters = pd.Index([ord(text) for text in vocab if len(text) == 1])
        self.character_ids = np.array([vocab[text] for text in vocab if len(text) == 1])
        merges = {
            int(symbols[text[:split]]) << 32 | int(symbols[text[split:]]): piece_id
            for text, piece_id in vocab.items()
            for split in range(1, len(text))
            if text[:split] in symbols and text[split:] in symbols
        }
        self.pairs = pd.Index(list(merges), dtype=np.int64)
        self.merged = np.array(list(merges.values()), np.int64)
        # Pieces with equal scores share a rank, so the leftmost pair merges first on a tie.
        ranks = np.unique([-piece.score for piece in pieces], return_inverse=True)[1]
        self.ranks = np.append(ranks[self.merged], NO_MERGE)

    @classmethod
    def from_file(cls, path: str | Path) -> PieceModel:
        """Load a ``.model`` file, rejecting models whose encoding this class cannot reproduce."""
        fields = list(_fields(Path(path).read_bytes()))
        trainer, normalizer = (dict(_fields(dict(fields)[number])) for number in (2, 3))
        charsmap = normalizer.get(2)
        add_dummy_prefix = normalizer.get(3, True)
        trim_spaces = normalizer.get(4, True)
        if (
            trainer.get(3) != BPE_MODEL_TYPE
            or charsmap
            or trim_spaces
            or not add_dummy_prefix
        ):
            raise ValueError(
                "only byte-pair models that leave text as it is are supported"
            )
        entries = (dict(_fields(entry)) for number, entry in fields if number == 1)
        pieces = [
            Piece(
                entry[1].decode(), *struct.unpack("<f", entry[2]), entry.get(3, NORMAL)
            )
            for entry in entries
        ]
        unknown_text = trainer.get(44, " \N{DOUBLE QUESTION MARK} ".encode()).decode()
        return cls(pieces, trainer.get(41, 1), trainer.get(42, 2), unknown_text)

    def segment(self, chunks: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids for each chunk."""
        texts = [_decode_utf8(chunk) for chunk in chunks.to_pylist()]
        lengths = np.array([len(text) for text in texts], np.int64)
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(
            np.int64
        )
        char_idx = self.characters.get_indexer(code_points)
        symbols = np.where(
            char_idx < 0, self.size + code_points, self.character_ids[char_idx]
        )
        chunk_idx = np.repeat(np.arange(len(texts)), lengths)
        offsets = lengths_to_offsets(lengths)

        short = lengths[chunk_idx] <= ROUND_CHARACTERS
        parts = [
            (chunk_idx[:0], symbols[:0]),
            *self._merge_all(chunk_idx[short], symbols[short]),
        ]
        for i in np.flatnonzero(lengths > ROUND_CHARACTERS):
            merged = self._merge_long(symbols[offsets[i] : offsets[i + 1]].tolist())
            parts.append((np.full(len(merged), i), np.array(merged)))
        chunk_idx, symbols = map(np.concatenate, zip(*parts))
        order = np.argsort(chunk_idx, kind="stable")
        chunk_idx, ids = self._fall_back_to_bytes(chunk_idx[order], symbols[order])
        return pa.ListArray.from_arrays(
            np.searchsorted(chunk_idx, np.arange(len(texts) + 1)), ids
        )

    def _merge_all(
        self, chunk_idx: np.ndarray, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge each chunk's best-ranked pair per round, yielding chunks once fully merged."""
        while len(symbols):
            starts = np.flatnonzero(np.diff(chunk_idx, prepend=-1))
            pair = self.pairs.get_indexer(symbols << 32 | np.roll(symbols, -1))
            pair[starts - 1] = -1
            best = np.minimum.reduceat(
                self.ranks[pair] << 32 | np.arange(len(pair)), starts
            )
            can_merge = best >> 32 != NO_MERGE
            pos = best[can_merge] & 0xFFFFFFFF
            symbols[pos] = self.merged[pair[pos]]
            is_active = np.repeat(can_merge, np.diff(starts, append=len(symbols)))
            yield chunk_idx[~is_active], symbols[~is_active]
            is_active[pos + 1] = False
            chunk_idx = chunk_idx[is_active]
            symbols = symbols[is_active]

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """Merge one chunk in the same order as ``_merge_all``, in O(n log n) using a heap."""
        next_pos = list(range(1, len(symbols) + 2))
        prev_pos = list(range(-1, len(symbols)))
        symbols.append(-1)
        heap: list[tuple[int, int, int, int]] = []

        def push_candidate(pos: int) -> None:
            if (key := symbols[pos] << 32 | symbols[next_pos[pos]]) in self.pairs:
                pair = self.pairs.get_loc(key)
                heapq.heappush(
                    heap, (int(self.ranks[pair]), pos, key, int(self.merged[pair]))
                )

        for pos in range(len(symbols) - 1):
            push_candidate(pos)
        while heap:
            _, pos, key, merged = heapq.heappop(heap)
            if symbols[pos] << 32 | symbols[right := next_pos[pos]] == key:
                symbols[pos], symbols[right] = merged, -1
                next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
                push_candidate(pos)
                if pos:
                    push_candidate(prev_pos[pos])
        return [symbol for symbol in symbols if symbol >= 0]

    def _fall_back_to_bytes(
        self, chunk_idx: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        code_points = symbols - self.size
        n_bytes = 1 + np.searchsorted([0x80, 0x800, 0x10000], code_points, side="right")
        utf8 = (
            code_points[code_points >= 0]
            .astype("<u4")
            .tobytes()
            .decode("utf-32-le")
            .encode()
        )
        ids = np.repeat(symbols, n_bytes)
        ids[ids >= self.size] = self.byte_ids[np.frombuffer(utf8, np.uint8)]
        return np.repeat(chunk_idx, n_bytes), ids.astype(np.int32)

    def encode(self, texts: pa.Array, table: ChunkTable) -> pa.ListArray:
        """Encode each text, adding BOS and EOS ids. The result does not depend on ``table``."""
        return pa.concat_arrays(
            [self._join_ids(texts[s], table) for s in text_batches(texts)]
        )

    def _join_ids(self, texts: pa.Array, table: ChunkTable) -> pa.ListArray:
        chunks, text_offsets = split_chunks(texts)
        encoded = chunks.dictionary_encode()
        table_idx = pc.index_in(encoded.dictionary, table.chunks)
        is_miss = table_idx.is_null().to_numpy(zero_copy_only=False)
        hits = table.ids.take(table_idx.drop_null())
        misses = encoded.dictionary.filter(is_miss)
        idx = np.where(is_miss, len(hits) + np.cumsum(is_miss), np.cumsum(~is_miss)) - 1
        tokens = pa.concat_arrays([hits, self.segment(misses)]).take(
            idx[encoded.indices.to_numpy()]
        )

        offsets = tokens.offsets.to_numpy()[text_offsets]
        bos_eos_ids = np.tile([self.begin_id, self.end_id], len(texts))
        ids = np.insert(
            tokens.values.to_numpy(), np.repeat(offsets, 2)[1:-1], bos_eos_ids
        )
        return pa.ListArray.from_arrays(offsets + 2 * np.arange(len(offsets)), ids)

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids, returning null for a null list or any invalid id."""
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        row_idx = np.repeat(np.arange(len(id_lists)), lengths)
        is_null = id_lists.is_null().to_numpy(False)
        is_invalid = (ids < 0) | (ids >= self.size)
        is_null[row_idx[is_invalid]] = True
        ids = np.where(is_invalid, self.end_id, ids)

        # A multi-byte character cannot span a control token, so split segments there too.
        offsets = lengths_to_offsets(lengths)
        is_control = self.kinds[ids] == CONTROL
        splits = np.union1d(offsets, np.flatnonzero(is_control))
        joined = pc.binary_join(
            pa.ListArray.from_arrays(splits, self.surfaces.take(ids)), b""
        )
        segments = [_decode_utf8(segment) for segment in joined.to_pylist()]
        texts = (
            "".join(segments[a:b])
            for a, b in pairwise(np.searchsorted(splits, offsets))
        )

        # Strip the dummy prefix added by encoding, but keep a leading space from a byte token.
        text_pos = np.append(np.flatnonzero(~is_control), len(ids))
        first_kinds = np.append(self.kinds[ids], CONTROL)[
            text_pos[np.searchsorted(text_pos, offsets)]
        ]
        stripped = [
            t.removeprefix(" ") if k == NORMAL else t
            for t, k in zip(texts, first_kinds)
        ]
        return pa.array(stripped, pa.string(), mask=is_null)


def build_chunk_table(
    docs: DataFrame, model: PieceModel, most: int = MAX_BROADCAST_CHUNKS
) -> DataFrame:
    """Return ``chunk, occurrences, ids`` for the most frequent chunks, up to ``most`` rows."""

    def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in text_batches(batch["text"]):
                batch_counts = split_chunks(batch["text"][batch_slice])[
                    0
                ].value_counts()
                yield pa.record_batch(batch_counts.flatten(), ["chunk", "occurrences"])

    @F.arrow_udf("array<int>")
    def segment_chunks(chunks: pa.Array) -> pa.Array:
        return model.segment(chunks)

    counts = stage(
        docs.select("text")
        .mapInArrow(count_chunks, "chunk binary, occurrences bigint")
        .where(F.octet_length("chunk") <= MAX_BROADCAST_CHUNK_BYTES)
        .groupBy("chunk")
        .agg(F.sum("occurrences").alias("occurrences"))
    ).rows
    # Find the frequency cutoff from a histogram of a few hundred bins to avoid a global sort.
    frequency_bin = F.floor(4 * F.log2("occurrences")).alias("commonness")
    remaining, cutoff = most, -1
    for bin_id, bin_size in sorted(
        counts.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        if (remaining := remaining - bin_size) < 0:
            cutoff = bin_id
            break
    return counts.where(frequency_bin > cutoff).withColumn(
        "ids", segment_chunks("chunk")
    )


def _broadcast_chunk_table(docs: DataFrame, model: PieceModel, most: int):
    table = build_chunk_table(docs, model, most).toArrow()
    ids = table["ids"].combine_chunks().cast(pa.list_(pa.int32()))
    return docs.sparkSession.sparkContext.broadcast(
        (table["chunk"].combine_chunks(), ids)
    )


def encode(
    docs: DataFrame, model: PieceModel, max_chunks: int = MAX_BROADCAST_CHUNKS
) -> DataFrame:
    """Tokenize ``text``, adding ``token_ids`` (including BOS and EOS) and ``n_tokens``.

    Texts are never truncated. A null text is treated as empty and gets only BOS and EOS, and each
    invalid UTF-8 byte is treated as U+FFFD. Ties between merges go to the leftmost pair.
    All rows are kept, including duplicates, and empty input gives empty output. Other columns pass
    through unless an output column overwrites them. ``max_chunks`` limits the size of the broadcast
    table and does not affect the token ids.
    """
    table = _broadcast_chunk_table(docs, model, max_chunks)

    @F.arrow_udf("array<int>")
    def encode_texts(texts: pa.Array) -> pa.Array:
        return model.encode(texts, ChunkTable(*table.value))

    encoded = docs.withColumn("token_ids", encode_texts("text"))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``token_ids`` into a ``decoded`` text column.

    The result is null if the list is null or contains a null or out-of-range id. Literal marker
    characters in the original text decode to spaces; all other text round-trips unchanged.
    """

    @F.arrow_udf("string")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return model.decode(id_lists)

    return df.withColumn("decoded", decode_ids("token_ids"))


def encode_with_digests(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Encode and decode each row: ``doc_id, n_tokens, ids_sha256, decoded_sha256, token_ids``.

    Token ids are hashed as little-endian uint32 values, the format a training data loader reads.
    Edge cases are handled as in :func:`encode`, and other columns are ignored.
    """
    table = _broadcast_chunk_table(docs, model, MAX_BROADCAST_CHUNKS)

    # Encode, hash and decode in one UDF. With chained UDFs, Spark would re-encode for each output.
    @F.arrow_udf("token_ids array<int>, ids_sha256 string, decoded string")
    def round_trip(texts: pa.Array) -> pa.Array:
        tokens = model.encode(texts, ChunkTable(*table.value))
        ids = tokens.values.to_numpy().astype("<u4")
        bounds = pairwise(tokens.offsets.to_pylist())
        digests = pa.array(
            (hashlib.sha256(ids[a:b]).hexdigest() for a, b in bounds), pa.string()
        )
        results = [tokens, digests, model.decode(tokens)]
        return pa.StructArray.from_arrays(
            results, ["token_ids", "ids_sha256", "decoded"]
        )

    return docs.select("doc_id", round_trip("text").alias("trip")).select(
        "doc_id",
        F.size("trip.token_ids").cast("long").alias("n_tokens"),
        "trip.ids_sha256",
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
        "trip.token_ids",
    )


def run_tokenizer_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    model = PieceModel.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return encode_with_digests(docs, model).drop("token_ids")
