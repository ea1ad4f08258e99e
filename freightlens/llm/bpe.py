"""Byte-level BPE encoding and decoding, using the merge ranks of a published vocabulary."""

import base64
import heapq
import os
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.llm.batches import with_computed_columns, flatten_bytes
from freightlens.llm.columns import sanitize_text
from freightlens.llm.pretokenizer import PreTokenizer

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Limits for the per-task token cache. Only pieces up to the length of a long word are cached.
_MAX_CACHED_PIECES = 500_000
_MAX_CACHED_PIECE_BYTES = 64

Ranks = Mapping[bytes, int]


def read_ranks(path: str | Path | None = None) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file, defaulting to the multilingual vocabulary in TOKENIZER_DIR."""
    path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    entries = (line.split() for line in path.read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def encode(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Tokenize the ``text`` column and add ``token_ids`` and ``token_offsets``, without a shuffle.

    The offsets give each token's starting byte in the text, so any token span can be mapped back to
    its source bytes. There are no special tokens.

    Null or empty text produces no tokens, and invalid UTF-8 is encoded as U+FFFD. Texts and words
    are never truncated. Rows are encoded independently, so duplicate rows get identical tokens and
    empty input returns no rows. Other columns pass through unless an output column replaces them.
    """
    schema = "token_ids array<int>, token_offsets array<int>"
    return with_computed_columns(docs, sanitize_text(), schema, Encoder(ranks))


def decode(df: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode each row's ``token_ids`` into a binary ``decoded`` column.

    The output is binary because a token span can end mid-character. A null list is treated as
    empty, and a list containing a null or unknown id decodes to null. Other columns pass through.
    """
    decoder = Decoder(ranks)
    ids = F.coalesce(F.col("token_ids"), F.array().cast("array<int>"))
    return with_computed_columns(
        df, ids, "decoded binary", lambda chunk: [decoder(chunk)]
    )


def encode_and_decode(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Add the ``token_ids`` and ``decoded`` columns of an ``encode``/``decode`` round trip.

    Both steps run in one Python worker, so the ids are sent to the JVM once and never sent back.
    """
    encoder, decoder = Encoder(ranks), Decoder(ranks)

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        ids, _ = encoder(texts)
        return [ids, decoder(ids)]

    return with_computed_columns(
        docs, sanitize_text(), "token_ids array<int>, decoded binary", round_trip
    )


class Encoder:
    """Encodes chunks of texts, running BPE merges once per distinct piece."""

    def __init__(self, ranks: Ranks) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        self._ranks = dict(ranks)
        self._token_sizes = (
            pc.binary_length(_tokens_by_id(ranks)).fill_null(0).to_numpy()
        )
        self._pretokenizer = PreTokenizer()
        self._cache: dict[bytes, tuple[int, ...]] = {}

    def __call__(self, texts: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
        """Return the token ids and token byte offsets for each text."""
        data, text_offsets = flatten_bytes(texts)
        starts = self._pretokenizer.piece_starts(data, text_offsets)
        buffers = [np.append(starts, len(data)).astype(np.int32), data]
        pieces = pa.Array.from_buffers(
            pa.binary(), len(starts), [None, *map(pa.py_buffer, buffers)]
        ).dictionary_encode()

        get_cached = self._cache.get
        merged = [
            get_cached(piece) or self._merge(piece)
            for piece in pieces.dictionary.to_pylist()
        ]
        ids_by_piece = pa.array(merged, pa.list_(pa.int32())).take(pieces.indices)

        ids = ids_by_piece.flatten().to_numpy()
        bounds = ids_by_piece.offsets.to_numpy()[np.searchsorted(starts, text_offsets)]
        sizes = self._token_sizes[ids]
        offsets = (
            np.cumsum(sizes) - sizes - np.repeat(text_offsets[:-1], np.diff(bounds))
        )
        return (
            pa.ListArray.from_arrays(bounds, ids),
            pa.ListArray.from_arrays(bounds, offsets.astype(np.int32)),
        )

    def _merge(self, piece: bytes) -> tuple[int, ...]:
        ids = merge_pairs(piece, self._ranks)
        if len(self._cache) >= _MAX_CACHED_PIECES:
            self._cache.clear()
        if len(piece) <= _MAX_CACHED_PIECE_BYTES:
            self._cache[piece] = ids
        return ids


class Decoder:
    """Decodes chunks of token id lists with one vectorized vocabulary lookup."""

    def __init__(self, ranks: Ranks) -> None:
        self._tokens = _tokens_by_id(ranks)

    def __call__(self, ids: pa.ListArray) -> pa.Array:
        """Return the decoded bytes for each list, or null if it has a null or unknown id."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        bounds = pc.subtract(ids.offsets, ids.offsets[0])
        tokens = pa.ListArray.from_arrays(
            bounds, self._tokens.take(pc.if_else(in_range, flat_ids, None))
        )
        return pc.binary_join(tokens, b"")


def merge_pairs(piece: bytes, ranks: Ranks) -> tuple[int, ...]:
    """Tokenize a piece by repeatedly merging the lowest-ranked adjacent pair, leftmost first.

    Candidate merges are kept in a heap, so even a megabyte-long piece takes near-linear time.
    """
    if piece in ranks:
        return (ranks[piece],)
    size, get_rank = len(piece), ranks.get
    # Linked list of parts, indexed by start offset: each part's end and the previous part's start.
    ends = list(range(1, size + 2))
    previous = list(range(-1, size))
    merge_heap = [
        (rank, start, start + 1, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(piece[start : start + 2])) is not None
    ]
    heapq.heapify(merge_heap)
    while merge_heap:
        _, start, middle, end = heapq.heappop(merge_heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], previous[end] = end, 0, start
        if start and (rank := get_rank(piece[previous[start] : end])) is not None:
            heapq.heappush(merge_heap, (rank, previous[start], start, end))
        if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
            heapq.heappush(merge_heap, (rank, start, end, ends[end]))
    return tuple(
        [ranks[piece[start:end]] for start, end in enumerate(ends[:size]) if end]
    )


def _tokens_by_id(ranks: Ranks) -> pa.Array:
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary())
