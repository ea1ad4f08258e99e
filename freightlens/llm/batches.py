"""Helpers for processing a partition's texts with NumPy in bounded-size chunks."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from freightlens.llm.columns import with_struct_fields

# Limits memory use, since intermediate arrays are many times larger than the input text.
# A document over this size gets its own chunk.
CHUNK_SIZE = 1 << 20


def with_computed_columns(
    df: DataFrame, source: Column, schema: str, compute: Callable[[pa.Array], Sequence]
) -> DataFrame:
    """Append the columns in ``schema`` by applying ``compute`` to chunks of ``source``.

    Only ``source`` is sent to the Python worker, and no shuffle is needed. Each task has its own
    copy of ``compute``, which may keep a cache between chunks.
    """
    struct = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(struct))

    def compute_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunks(batch):
                columns = zip(compute(chunk), fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in columns]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    return with_struct_fields(
        df, F.arrow_udf(compute_chunks, struct)(source), struct.names
    )


def iter_chunks(values: pa.Array, size: int = CHUNK_SIZE) -> Iterator[pa.Array]:
    """Yield slices of about ``size`` bytes or list items, sizing structs by their first field."""
    sizing_values = values.field(0) if pa.types.is_struct(values.type) else values
    length_fn = (
        pc.list_value_length
        if pa.types.is_list(sizing_values.type)
        else pc.binary_length
    )
    ends = np.cumsum(length_fn(sizing_values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        max_end = size + (ends[start - 1] if start else 0)
        stop = max(start + 1, int(np.searchsorted(ends, max_end, "right")))
        yield values[start:stop]
        start = stop


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets."""
    texts = texts.cast(pa.binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def count_bytes(texts: pa.Array, target_bytes: bytes) -> np.ndarray:
    """Count the bytes in each text that appear in ``target_bytes``."""
    data, offsets = flatten_bytes(texts)
    mask = data.tobytes().translate(bytes(byte in target_bytes for byte in range(256)))
    return np.diff(np.searchsorted(np.flatnonzero(np.frombuffer(mask, bool)), offsets))


class TextSegments(NamedTuple):
    """The words or lines of a chunk of texts, in order, each with the index of its source text."""

    values: pa.Array
    owners: np.ndarray
    text_count: int

    def total(self, weights: np.ndarray | None = None, at=slice(None)) -> np.ndarray:
        """Count the segments selected by ``at`` per text, or sum their ``weights`` if given."""
        return np.bincount(self.owners[at], weights, self.text_count).astype(np.int64)

    def lengths(self) -> np.ndarray:
        """Return the length of each segment in code points."""
        return pc.utf8_length(self.values).to_numpy()

    def identities(self) -> np.ndarray:
        """Return an integer key per segment that uniquely identifies its (text, value) pair."""
        value_ids = pc.dictionary_encode(self.values).indices.to_numpy()
        return (self.owners << 32 | value_ids).view(np.uint64)


def split_words(texts: pa.Array) -> TextSegments:
    """Split texts into words on ASCII whitespace."""
    return _drop_blank_segments(pc.ascii_split_whitespace(_as_strings(texts)))


def split_lines(texts: pa.Array) -> TextSegments:
    """Split texts on line feeds, dropping blank lines."""
    return _drop_blank_segments(pc.split_pattern(_as_strings(texts), "\n"))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` for each start and size."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(sizes.sum())


def _as_strings(texts: pa.Array) -> pa.Array:
    return texts.cast(pa.binary()).view(pa.string())


def _drop_blank_segments(segments: pa.ListArray) -> TextSegments:
    values = segments.flatten()
    non_blank = pc.and_not(
        pc.greater(pc.binary_length(values), 0), pc.ascii_is_space(values)
    )
    text_indices = pc.list_parent_indices(segments).filter(non_blank).to_numpy()
    return TextSegments(values.filter(non_blank), text_indices, len(segments))
