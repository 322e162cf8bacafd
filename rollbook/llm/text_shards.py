"""Split corpus text into shards that are each small enough for one suffix array.

A *window* is the fixed-length substring starting at a given position. Its *anchor* (a minimizer) is
the minimum hash over its substrings of about half that length. Equal windows have equal anchors,
and adjacent windows usually share one, so anchors form a compact index of which windows must be
compared across shards, with no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

from rollbook.llm.arrays import (
    slice_by_budget,
    get_bytes_and_offsets,
    split_segments,
    enable_memory_reuse,
    concat_ranges,
    splitmix64,
)
from rollbook.llm.suffix_array import (
    compute_lcp_array,
    build_suffix_array,
    uint64_windows,
)

SHARD_DDL = "doc_id array<long>, content array<long>, offset array<long>, size array<long>, text binary"


def pack_shards(
    docs: pa.RecordBatch, window_length: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per shard, splitting long texts into overlapping chunks so each window is in exactly one."""
    data, doc_offsets = get_bytes_and_offsets(docs["text"])
    rows, offsets, window_counts = split_segments(
        np.diff(doc_offsets) - window_length + 1, shard_bytes - window_length + 1
    )
    starts = doc_offsets[rows] + offsets
    sizes = window_counts + window_length - 1
    chunks = {name: docs[name].to_numpy()[rows] for name in ("doc_id", "content")} | {
        "offset": offsets,
        "size": sizes,
    }
    for shard_slice in slice_by_budget(sizes, shard_bytes):
        text = b"".join(
            data[start : start + size]
            for start, size in zip(starts[shard_slice], sizes[shard_slice])
        )
        list_columns = {name: [values[shard_slice]] for name, values in chunks.items()}
        yield pa.record_batch(list_columns | {"text": [zstandard.compress(text, 1)]})


@dataclass(frozen=True)
class Shard:
    """Concatenated document chunks, viewed as sliding windows of ``length`` bytes."""

    text: np.ndarray
    doc_id: np.ndarray
    content: np.ndarray
    offset: np.ndarray
    size: np.ndarray
    length: int

    @staticmethod
    def unpack(
        rows: pa.RecordBatch | pa.Table, index: int, window_length: int
    ) -> "Shard":
        enable_memory_reuse()
        text = np.frombuffer(
            zstandard.decompress(rows["text"][index].as_py()), np.uint8
        )
        list_columns = (
            rows[name][index].values.to_numpy()
            for name in ("doc_id", "content", "offset", "size")
        )
        return Shard(text, *list_columns, window_length)

    def windows(self) -> np.ndarray:
        """Return a mask of valid window starts, excluding positions too close to the end of a chunk."""
        is_start = np.ones(len(self.text), bool)
        is_start[
            concat_ranges(
                np.cumsum(self.size) - self.length + 1,
                np.full(len(self.size), self.length - 1),
            )
        ] = False
        return is_start

    def anchors(self) -> np.ndarray:
        """Return the anchor of the window at each position."""
        word_hashes = splitmix64(uint64_windows(self.text, self.length).copy())
        hashes, hashed_bytes = word_hashes, 8
        while hashed_bytes + 8 <= self.length // 2:
            hashes = (
                hashes[:-8] * np.uint64(0x9E3779B97F4A7C15) + word_hashes[hashed_bytes:]
            )
            hashed_bytes += 8
        hashes_per_window = self.length - hashed_bytes + 1
        span = 1
        while span < hashes_per_window:
            step = min(span, hashes_per_window - span)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            span += step
        return hashes[: len(self.text)]

    def excerpt(self, starts: np.ndarray, window_counts: np.ndarray) -> "Shard":
        """Return a shard with only the given window ranges, or this shard if the result would be no smaller."""
        sizes = window_counts + self.length - 1
        if sizes.sum() >= len(self.text):
            return self
        locations = self.locate(starts)
        text = self.text[concat_ranges(starts, sizes)]
        return Shard(
            text,
            locations["doc_id"],
            locations["content"],
            locations["start"],
            sizes,
            self.length,
        )

    def repeated(self, ranks: np.ndarray) -> np.ndarray:
        """Return a mask of the windows that also occur in a document with a smaller ID in this shard."""
        suffix_array = build_suffix_array(ranks)
        is_window_start = self.windows()
        matches_previous = (
            compute_lcp_array(self.text, suffix_array, self.length) == self.length
        )
        tied = np.flatnonzero(matches_previous | np.roll(matches_previous, -1))
        positions = suffix_array[tied]
        is_group_start = ~matches_previous[tied]
        doc_ids = np.where(
            is_window_start[positions],
            self.locate(positions)["doc_id"],
            np.iinfo(np.int64).max,
        )
        min_doc_ids = np.minimum.reduceat(doc_ids, np.flatnonzero(is_group_start))[
            np.cumsum(is_group_start) - 1
        ]
        is_duplicate = np.zeros(len(self.text), bool)
        is_duplicate[positions] = doc_ids > min_doc_ids
        return is_duplicate & is_window_start

    def locate(self, positions: np.ndarray) -> dict[str, np.ndarray]:
        """Map each shard position to its document and its byte offset (``start``) within that document."""
        chunk_starts = np.cumsum(self.size) - self.size
        chunk_index = np.searchsorted(chunk_starts, positions, "right") - 1
        return {
            "doc_id": self.doc_id[chunk_index],
            "content": self.content[chunk_index],
            "start": positions - chunk_starts[chunk_index] + self.offset[chunk_index],
        }
