"""Suffix sampling and front coding of sorted suffix runs for the shuffle.

Sorting the suffix at every byte offset would shuffle fifty times the corpus size. Instead, each
window of the match length is anchored at its minimizer: the seed (a short substring) with the
smallest hash. The anchor depends only on the window's bytes, so identical windows have the same
anchor offset, called the *lead*. Adjacent windows usually share an anchor and are represented by a
single suffix. The suffix also stores their bytes before the anchor, so matches are always verified
by comparing bytes rather than hashes.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from freightlens.llm.batches import concat_ranges, mix64
from freightlens.llm.loser_tree import FixedWidthStrings, unaligned_uint64_view

# A suffix starts at offset ``anchor`` and represents the windows with leads from ``min_lead`` to
# ``max_lead``. In periodic text it also represents its overlapping duplicates, the last of which
# starts ``extent`` bytes later. ``prefix`` is its common prefix length with the previous suffix.
SUFFIX_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("variant", "<i8"),
        ("anchor", "<i4"),
        ("extent", "<i4"),
        ("bucket", "<i4"),
        ("min_lead", "<i2"),
        ("max_lead", "<i2"),
        ("prefix", "<i2"),
    ]
)

_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_WINDOWS_PER_BATCH = 1 << 15


class TextChunk(NamedTuple):
    """A chunk of a document's text, starting at byte ``offset``."""

    doc_id: int
    variant: int
    offset: int
    data: bytes


class Suffixes(NamedTuple):
    """A batch of suffixes, each with a ``SUFFIX_DTYPE`` record and a row of bytes.

    A row holds the bytes starting at the anchor, followed by the bytes before it. Bytes outside
    the suffix's windows are zeroed.
    """

    rows: np.ndarray
    fields: np.ndarray

    def take(self, indices: np.ndarray) -> "Suffixes":
        """Return the suffixes at ``indices``, in the given order."""
        return Suffixes(self.rows.take(indices, axis=0), self.fields.take(indices))


@dataclass(frozen=True)
class SuffixSampler:
    """Samples suffixes that cover every window of ``length`` bytes and assigns them to buckets.

    Suffixes are partitioned by seed hash, so any that could share a window are in the same bucket.
    ``crowded`` lists the hashes of hot seeds that would cause skew. Each window with a hot seed
    becomes a separate suffix and is partitioned by the hash of the full window.
    """

    length: int
    buckets: int
    crowded: np.ndarray

    @property
    def seed_length(self) -> int:
        """Seed size in bytes. Longer seeds reduce skew; shorter ones produce fewer suffixes."""
        return max(1, self.length // 4)

    @property
    def max_lead(self) -> int:
        """Maximum offset of an anchor within its window."""
        return self.length - self.seed_length

    def sample(self, chunks: Sequence[TextChunk]) -> tuple[Suffixes, np.ndarray]:
        """Return the suffixes sampled from ``chunks`` and their partitioning hashes."""
        doc_ids, variants, offsets, texts = zip(*chunks, strict=True)
        padding = bytes(self.length + 8)
        data = np.frombuffer(b"".join([padding, *texts, padding]), np.uint8)
        sizes = np.array([len(text) for text in texts])
        starts = len(padding) + np.cumsum(sizes) - sizes
        words = unaligned_uint64_view(data)

        group_starts, counts, leads = self._windows_by_anchor(words, starts, sizes)
        hashes = _hash_at(words, group_starts + leads, self.seed_length)
        is_hot = np.isin(hashes, self.crowded)
        hot_starts = concat_ranges(group_starts[is_hot], counts[is_hot])
        group_starts = np.append(group_starts[~is_hot], hot_starts)
        counts = np.append(counts[~is_hot], np.ones_like(hot_starts))
        leads = np.append(leads[~is_hot], np.zeros_like(hot_starts))
        hashes = np.append(hashes[~is_hot], _hash_at(words, hot_starts, self.length))

        anchors = group_starts + leads
        chunk_ids = np.searchsorted(starts, group_starts, "right") - 1
        fields = np.zeros(len(anchors), SUFFIX_DTYPE)
        fields["doc_id"], fields["variant"] = np.take(doc_ids, chunk_ids), np.take(
            variants, chunk_ids
        )
        fields["anchor"] = anchors + (np.array(offsets) - starts)[chunk_ids]
        fields["bucket"] = mix64(hashes) % self.buckets
        fields["min_lead"], fields["max_lead"] = leads - counts + 1, leads
        after = sliding_window_view(data, self.length)[anchors]
        before = sliding_window_view(data, self.max_lead)[anchors - self.max_lead]
        rows = np.hstack([after, before])
        rows *= self._stored_bytes(fields)

        # Text with a short period repeats the same suffix in every period, so keep only the first.
        same_as_prev = (
            np.diff([chunk_ids, counts, leads, hashes.view(np.int64)]) == 0
        ).all(axis=0)
        candidates = 1 + np.flatnonzero(
            same_as_prev & (np.diff(group_starts) == counts[1:])
        )
        keep_idx = np.delete(
            np.arange(len(rows)),
            candidates[(rows[candidates] == rows[candidates - 1]).all(1)],
        )
        fields["extent"][keep_idx] = (
            anchors[np.append(keep_idx[1:], len(rows)) - 1] - anchors[keep_idx]
        )
        return Suffixes(rows, fields).take(keep_idx), hashes[keep_idx]

    def encode(self, run: Suffixes) -> tuple[bytes, bytes]:
        """Encode a sorted run as compressed fields and compressed, front-coded rows."""
        rows, fields = run.rows, run.fields.copy()
        fields["prefix"] = FixedWidthStrings(rows).adjacent_prefixes(
            np.arange(len(rows))
        )
        # Splitting the fields into byte planes produces long runs of zeros, which compress well.
        planes = fields.view(np.uint8).reshape(-1, SUFFIX_DTYPE.itemsize).T.tobytes()
        return zstandard.compress(planes), zstandard.compress(
            rows[self._stored_bytes(fields)]
        )

    def decode(self, runs: Sequence[tuple[bytes, bytes]]) -> tuple[Suffixes, list[int]]:
        """Decode ``runs`` and return their concatenated suffixes and the size of each run."""
        decompress = zstandard.ZstdDecompressor().decompress
        planes = [np.frombuffer(decompress(fields), np.uint8) for fields, _ in runs]
        planes = [plane.reshape(SUFFIX_DTYPE.itemsize, -1) for plane in planes]
        fields = np.ascontiguousarray(np.hstack(planes).T).view(SUFFIX_DTYPE).ravel()
        rows = np.zeros((len(fields), self.length + self.max_lead), np.uint8)
        sizes = [plane.shape[1] for plane in planes]
        for (_, tails), (start, stop) in zip(
            runs, pairwise(np.cumsum([0, *sizes])), strict=True
        ):
            mask = self._stored_bytes(fields[start:stop])
            rows[start:stop][mask] = np.frombuffer(decompress(tails), np.uint8)

        targets = np.arange(len(rows))
        prefix_lengths = fields["prefix"].copy()
        for column in range(rows.shape[1]):
            targets = targets[prefix_lengths[targets] > column]
            follows_source = np.diff(targets, prepend=-1) != 1
            sources = np.maximum.accumulate((targets - 1) * follows_source)
            rows[targets, column] = rows[sources, column]
        return Suffixes(rows, fields), sizes

    def _stored_bytes(self, fields: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes covered by each row's windows, excluding its shared prefix."""
        width = self.length + self.max_lead
        from_column = np.arange(width) >= np.arange(width + 1)[:, None]
        mask = ~from_column.take(self.length - fields["min_lead"], axis=0)
        mask |= from_column.take(width - fields["max_lead"], axis=0)
        mask &= from_column.take(fields["prefix"], axis=0)
        return mask

    def _windows_by_anchor(
        self, words: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group adjacent windows by anchor and return each group's start, size and first lead."""
        stops = starts + sizes - self.length + 1
        leads = np.concatenate(
            [
                self._leads(
                    words, begin, min(begin + _WINDOWS_PER_BATCH, stops[-1] + 1)
                )
                for begin in range(0, stops[-1] + 1, _WINDOWS_PER_BATCH)
            ]
        )
        is_boundary = np.diff(leads, prepend=leads[:1]) != -1
        is_boundary[starts] = is_boundary[stops] = True
        bounds = np.flatnonzero(is_boundary)
        group_starts = bounds[:-1]
        counts = np.diff(bounds)
        in_chunk = np.searchsorted(starts, group_starts, "right") > np.searchsorted(
            stops, group_starts, "right"
        )
        return group_starts[in_chunk], counts[in_chunk], leads[group_starts[in_chunk]]

    def _leads(self, words: np.ndarray, begin: int, end: int) -> np.ndarray:
        """Return the offset of the leftmost minimizer in each window from ``begin`` to ``end``."""
        hashes = _hash_at(words, slice(begin, end + self.max_lead), self.seed_length)
        positions = np.arange(len(hashes), dtype=np.uint32)
        minimizers = (hashes >> 48).astype(np.uint32) << 16 | positions
        covered = 1
        while covered <= self.max_lead:
            step = min(covered, self.max_lead + 1 - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered += step
        return ((minimizers & 0xFFFF) - positions[: end - begin]).astype(np.int16)


def _hash_at(words: np.ndarray, starts: np.ndarray | slice, size: int) -> np.ndarray:
    """Hash the ``size`` bytes at each offset in ``starts``."""
    if size < 8:
        return mix64(words[starts] << 8 * (8 - size))
    hashes = words[size - 8 :][starts] * _HASH_FACTOR
    for offset in range(0, size - 8, 8):
        hashes = (hashes ^ (hashes >> 32) ^ words[offset:][starts]) * _HASH_FACTOR
    return hashes
