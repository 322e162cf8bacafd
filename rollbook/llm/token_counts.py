"""Compute exact token counts in Arrow batches without materializing the token IDs of a whole text.

Texts are split into chunks at safe boundaries, where splitting does not change the tokenization.
Chunks are batched by byte size, so one long text uses the same memory as many short ones.
Each distinct chunk is encoded once, and only its token count is cached.
"""

import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from rollbook.llm.arrays import slice_by_budget, to_binary_array, get_bytes_and_offsets

BATCH_BYTES = 1 << 21
# Limits on the text passed to one tokenizer call and the text held in a task's token count cache.
_MAX_CALL_BYTES = 1 << 16
_CACHE_BYTES = 6 << 20
# Synthetic texts covering every kind of context in which a boundary can occur.
_PROBE_TEXTS = ["It's a  test, of the", "12 345 - - ", "a <|endoftext|> <s> b"]
_PROBE_TEXTS += ["ways;\n\nto", "a\nb", "cut .\n é", "中文 \t x"]
# The last two UTF-8 bytes of each non-ASCII whitespace character and of SentencePiece's space marker.
_WHITESPACE_SUFFIXES = [
    int.from_bytes(char.encode()[-2:])
    for char in [*filter(str.isspace, map(chr, range(0x80, 0x3001))), "▁"]
]
# Matches a digit, Latin letter, kana or Han character followed by a punctuation mark.
_CLAUSE_END_PATTERN = re.compile(
    r"[0-9A-Za-z\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5](?=[+,./:;、。，])"
)


def token_count(
    text: Column | str, tokenizer_file: str | Path, batch_bytes: int = BATCH_BYTES
) -> Column:
    """Count the tokens in each text, without added special tokens, truncation or padding.

    ``tokenizer_file`` is a ``.json`` file from the tokenizers library or a SentencePiece ``.model``, and is
    read only on the driver. Null and empty texts have 0 tokens, and rows are counted independently.
    A boundary is safe if no token spans a word and the space or newline after it. This is checked on
    probe texts, and texts are left unsplit if the tokenizer fails the check. For plain byte-level BPE,
    long runs without whitespace, such as Chinese or minified code, are also split before punctuation.
    """
    path = Path(tokenizer_file)
    if path.suffix not in _ENCODERS:
        raise ValueError(f"{path.name} is not one of {', '.join(_ENCODERS)}")
    encoder_cls = _ENCODERS[path.suffix]
    tokenizer_bytes = path.read_bytes()

    @arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _TokenCounter(encoder_cls(tokenizer_bytes), batch_bytes)
        for texts in batches:
            slices = slice_by_budget(
                np.diff(get_bytes_and_offsets(texts)[1]), batch_bytes
            )
            yield pa.array(
                np.concatenate(
                    [counter.count(texts[batch_slice]) for batch_slice in slices]
                )
            )

    return count_tokens(make_valid_utf8(text))


class _JsonEncoder:
    drops_space = False

    def __init__(self, tokenizer_bytes: bytes):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_buffer(tokenizer_bytes)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        # The byte-level regex always splits between a letter or digit and the punctuation after it.
        self.stops_at_punctuation = (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                token.single_word or _CLAUSE_END_PATTERN.search(token.content)
                for token in added_tokens
            )
        )

    def lengths(self, texts: list[str]) -> list[int]:
        return list(
            map(len, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )


class _SentencePieceEncoder:
    # SentencePiece prepends a space to every input, so the space at a boundary must be dropped.
    drops_space = True
    stops_at_punctuation = False

    def __init__(self, tokenizer_bytes: bytes):
        self._processor = SentencePieceProcessor(model_proto=tokenizer_bytes)

    def lengths(self, texts: list[str]) -> list[int]:
        return list(map(len, self._processor.encode(texts, num_threads=1)))


_ENCODERS = {".json": _JsonEncoder, ".model": _SentencePieceEncoder}


class _TokenCounter:
    def __init__(self, encoder: _JsonEncoder | _SentencePieceEncoder, batch_bytes: int):
        self._encoder = encoder
        self._batch_bytes = batch_bytes
        self._memo: dict[str, int] = {}
        self._memo_bytes = 0
        for separators in (b" \n", b" ", b""):
            self._separates = np.isin(np.arange(256), list(separators))
            if self.count(pa.array(_PROBE_TEXTS)).tolist() == encoder.lengths(
                _PROBE_TEXTS
            ):
                break

    def count(self, texts: pa.Array) -> np.ndarray:
        data, offsets = get_bytes_and_offsets(texts)
        split_points = self._safe_boundaries(data, offsets)
        if self._encoder.drops_space:
            data = np.delete(data, split_points)
            offsets = offsets - np.searchsorted(split_points, offsets)
            split_points = split_points - np.arange(len(split_points))
        chunk_offsets = np.sort(np.concatenate([offsets, split_points]), kind="stable")
        sizes = np.diff(chunk_offsets)
        chunks = to_binary_array(data, sizes).view(pa.string())
        counts = [
            self._lengths(chunks[batch_slice])
            for batch_slice in slice_by_budget(sizes, self._batch_bytes)
        ]
        return np.diff(
            np.cumsum(np.concatenate([[0], *counts]))[
                np.searchsorted(chunk_offsets, offsets)
            ]
        )

    def _safe_boundaries(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the positions of separators that are inside a text and follow a non-whitespace character."""
        is_text_boundary = np.zeros(len(data) + 1, bool)
        is_text_boundary[offsets] = True
        candidates = np.flatnonzero(
            self._separates[data] & ~is_text_boundary[:-1] & ~is_text_boundary[1:]
        )
        prev_byte = data[candidates - 1]
        prev_two_bytes = (
            data[candidates - 2].astype(np.int32) << 8 | data[candidates - 1]
        )
        return candidates[
            (prev_byte > 0x20) & ~np.isin(prev_two_bytes, _WHITESPACE_SUFFIXES)
        ]

    def _lengths(self, chunks: pa.Array) -> np.ndarray:
        if self._memo_bytes > _CACHE_BYTES:
            self._memo, self._memo_bytes = {}, 0
        dict_encoded = chunks.dictionary_encode()
        distinct_chunks = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        counts = np.array([self._memo.get(chunk, -1) for chunk in distinct_chunks])
        cache_misses = np.flatnonzero(counts < 0)
        sizes = np.diff(get_bytes_and_offsets(dict_encoded.dictionary)[1])[cache_misses]
        for batch_slice in slice_by_budget(sizes, _MAX_CALL_BYTES):
            batch = distinct_chunks[cache_misses[batch_slice]].tolist()
            batch_counts = (
                self._encoder.lengths(batch)
                if len(batch) > 1
                else [self._length_in_clauses(*batch)]
            )
            counts[cache_misses[batch_slice]] = batch_counts
            self._memo.update(zip(batch, batch_counts))
        self._memo_bytes += sizes.sum()
        return counts[dict_encoded.indices.to_numpy()]

    def _length_in_clauses(self, chunk: str) -> int:
        """Count the tokens in a chunk that may be too large for one call, allowing four bytes per character."""
        step = min(self._batch_bytes, _MAX_CALL_BYTES) // 4
        start = 0
        num_tokens = 0
        while self._encoder.stops_at_punctuation and (
            match := _CLAUSE_END_PATTERN.search(chunk, start + step)
        ):
            num_tokens += self._encoder.lengths([chunk[start : match.end()]])[0]
            start = match.end()
        return num_tokens + self._encoder.lengths([chunk[start:]])[0]
