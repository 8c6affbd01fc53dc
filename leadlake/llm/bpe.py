"""Byte-level byte-pair encoding (BPE) of full texts, and decoding back to bytes.

Texts are pre-tokenized into pieces with a regex, and each distinct piece is encoded once per batch.
Pieces are bucketed by length into padded matrices, one piece per row. Each iteration merges the
leftmost lowest-rank pair in every row, shifts the remaining tokens left, and drops finished rows.
Token ids match those of the tiktoken library. No shuffle is required.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import re
from array import array
from collections.abc import Mapping
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.llm.arrays import BATCH_BYTES, lengths_to_offsets, text_batches

RANK_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16. The regex module recognizes them, but tiktoken
# treats them as symbols when splitting.
NEWER_CHARACTERS = re.compile(
    r"(?=[^\x00-\u0557])"
    r"[\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2"
    r"\ua7f1\uab6c\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    r"\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f"
    r"\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016ed3\U00016ff2-\U00016ff6"
    r"\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U000191d2\U0001b123-\U0001b128"
    r"\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001dfff\U0001e6c0-\U0001e6ff"
    r"\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U0003fc3f]"
)

# Matrix merging is quadratic in the width, so pieces over the maximum are merged individually.
BUCKET_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256)
PADDING = -1
NO_MERGE = np.iinfo(np.int32).max


class Tokenizer:
    """Byte-level BPE tokenizer. A token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary must have a token for each of the 256 bytes"
            )
        self.ranks = dict(ranks)
        self.pattern = regex.compile(pattern)
        by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.binary()
        )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        # Any two tokens whose concatenation is a token can merge, whichever pair it was trained on.
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self.pairs = pd.Index(list(merges), dtype=np.int64)
        self.pair_ranks = np.array([*merges.values(), NO_MERGE], np.int32)

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Tokenizer:
        """Load a rank file with one Base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids. A null text yields an empty list."""
        return pa.concat_arrays(
            [self._encode_batch(texts[batch]) for batch in text_batches(texts)]
        )

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes, or to null if it is null or contains an unknown id."""
        ids = id_lists.flatten().fill_null(PADDING).to_numpy()
        tokens = self.tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.tokens)))
        )
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
        )

    def _encode_batch(self, texts: pa.Array) -> pa.ListArray:
        raw = texts.cast(pa.binary()).fill_null(b"").to_pylist()
        split_texts = [
            pa.array(self._split(text.decode(errors="replace")), pa.binary())
            for text in raw
        ]
        pieces = (
            pa.chunked_array(split_texts, pa.binary())
            .combine_chunks()
            .dictionary_encode()
        )
        ids = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        piece_offsets = lengths_to_offsets([len(text) for text in split_texts])
        return pa.ListArray.from_arrays(ids.offsets.take(piece_offsets), ids.values)

    def _split(self, text: str) -> list[str]:
        if text.isascii() or not NEWER_CHARACTERS.search(text):
            return self.pattern.findall(text, concurrent=False)
        lengths = map(len, self.pattern.findall(NEWER_CHARACTERS.sub("\ufffd", text)))
        return [
            text[start:end] for start, end in pairwise(accumulate(lengths, initial=0))
        ]

    def _encode_pieces(self, pieces: pa.BinaryArray) -> pa.ListArray:
        vocab_ids = pc.index_in(pieces, self.tokens).fill_null(PADDING).to_numpy()
        lengths = pc.binary_length(pieces).to_numpy()
        bucket_ids = np.where(
            vocab_ids == PADDING, np.searchsorted(BUCKET_WIDTHS, lengths), -1
        )

        bucket_rows = [np.flatnonzero(bucket_ids == -1)]
        encoded = [
            pa.ListArray.from_arrays(
                np.arange(len(bucket_rows[0]) + 1), vocab_ids[bucket_rows[0]]
            )
        ]
        for bucket_id, width in enumerate(BUCKET_WIDTHS):
            rows = np.flatnonzero(bucket_ids == bucket_id)
            data = np.frombuffer(b"".join(pieces.take(rows).to_numpy(False)), np.uint8)
            # Pad one column on each side so that every token has two neighbours.
            matrix = np.full((len(rows), width + 2), PADDING, np.int32)
            matrix[:, 1:-1][np.arange(width) < lengths[rows, None]] = self.byte_ids[
                data
            ]
            merged = self._merge_rows(matrix)
            is_token = merged != PADDING
            bucket_rows.append(rows)
            encoded.append(
                pa.ListArray.from_arrays(
                    lengths_to_offsets(is_token.sum(axis=1)), merged[is_token]
                )
            )
        bucket_rows.append(np.flatnonzero(bucket_ids == len(BUCKET_WIDTHS)))
        long_pieces = pieces.take(bucket_rows[-1]).to_pylist()
        encoded.append(
            pa.array(map(self._merge_long, long_pieces), pa.list_(pa.int32()))
        )
        return pa.concat_arrays(encoded).take(np.argsort(np.concatenate(bucket_rows)))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's merge rank. A miss gets index -1, which holds ``NO_MERGE``."""
        keys = left.astype(np.int64) << 32 | right
        return self.pair_ranks[self.pairs.get_indexer(keys.ravel())].reshape(keys.shape)

    def _merge_rows(self, ids: np.ndarray) -> np.ndarray:
        result = np.full_like(ids, PADDING)
        active_rows = np.arange(len(ids))
        ranks = self._rank(ids[:, :-1], ids[:, 1:])
        while len(ids):
            pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(ids)), pos]
            done = min_ranks == NO_MERGE
            result[active_rows[done], : ids.shape[1]] = ids[done]
            active_rows, ids, ranks, pos, min_ranks = (
                arr[~done] for arr in (active_rows, ids, ranks, pos, min_ranks)
            )

            in_prefix = np.arange(ids.shape[1] - 1) <= pos[:, None]
            ids = np.where(in_prefix, ids[:, :-1], ids[:, 1:])
            ranks = np.where(in_prefix[:, :-1], ranks[:, :-1], ranks[:, 1:])
            rows = np.arange(len(ids))
            ids[rows, pos] = min_ranks
            ranks[rows, pos - 1] = self._rank(ids[rows, pos - 1], min_ranks)
            ranks[rows, pos] = self._rank(min_ranks, ids[rows, pos + 1])
        return result

    def _merge_long(self, piece: bytes) -> list[int]:
        """Merge a long piece in O(n log n) using a heap, in the same order as ``_merge_rows``."""
        # Linked list indexed by token start offset: the token's end and the previous token's start.
        ends = array("i", range(1, len(piece) + 1))
        prev_starts = array("i", range(-1, len(piece)))
        heap: list[int] = []

        def get_pair_rank(start: int) -> int | None:
            middle = ends[start]
            has_next = start < middle < len(piece)
            return self.ranks.get(piece[start : ends[middle]]) if has_next else None

        def push_candidate(start: int) -> None:
            if start >= 0 and (rank := get_pair_rank(start)) is not None:
                heapq.heappush(heap, rank << 32 | start)

        for start in range(len(piece)):
            push_candidate(start)
        while heap:
            rank, start = divmod(heapq.heappop(heap), 1 << 32)
            if get_pair_rank(start) == rank:
                middle = ends[start]
                ends[start], ends[middle] = ends[middle], 0
                prev_starts[ends[start]] = start
                push_candidate(prev_starts[start])
                push_candidate(start)
        return [self.ranks[piece[start:end]] for start, end in enumerate(ends) if end]


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize each row's ``text`` and add ``token_ids`` and ``n_tokens`` columns.

    Null and empty texts yield no ids, and invalid UTF-8 bytes are replaced with U+FFFD.
    There are no special tokens. All rows are kept, including duplicates, and other columns pass
    through unless an output column of the same name overwrites them.

    Texts are never truncated, and empty input produces empty output.
    """

    @F.arrow_udf("array<int>")
    def encode_udf(texts: pa.Array) -> pa.Array:
        return tokenizer.encode(texts)

    encoded = docs.withColumn("token_ids", encode_udf("text"))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode each row's ``token_ids`` into a ``decoded`` column.

    The column is binary because a truncated list of ids may end mid-character. It is null if the
    list is null, or contains a null or an out-of-vocabulary id.
    """

    @F.arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return tokenizer.decode(id_lists)

    return df.withColumn("decoded", decode_udf("token_ids"))


def encode_with_digests(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Round-trip each row and return ``doc_id, n_tokens, ids_sha256, decoded_sha256, token_ids``.

    Ids are hashed as little-endian unsigned 32-bit integers, the format a training loader reads.
    Edge cases are handled as in :func:`encode`, and other columns are ignored.
    """

    # Encode, hash and decode in one UDF. With chained UDFs, Spark would re-encode for each output.
    @F.arrow_udf("token_ids array<int>, ids_sha256 string, decoded binary")
    def round_trip_udf(texts: pa.Array) -> pa.Array:
        id_lists = tokenizer.encode(texts)
        ids = id_lists.values.to_numpy().astype("<u4")
        bounds = pairwise(id_lists.offsets.to_pylist())
        digests = pa.array(
            (hashlib.sha256(ids[a:b]).hexdigest() for a, b in bounds), pa.string()
        )
        results = [id_lists, digests, tokenizer.decode(id_lists)]
        return pa.StructArray.from_arrays(
            results, ["token_ids", "ids_sha256", "decoded"]
        )

    return docs.select("doc_id", round_trip_udf("text").alias("trip")).select(
        "doc_id",
        F.size("trip.token_ids").cast("long").alias("n_tokens"),
        "trip.ids_sha256",
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
        "trip.token_ids",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its ids and decoded bytes."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    tokenizer = Tokenizer.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return encode_with_digests(docs, tokenizer).drop("token_ids")
