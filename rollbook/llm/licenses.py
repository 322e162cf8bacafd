"""Detect license notices using conditional compression.

A candidate block is extracted around each occurrence of a template's cue words. It is compressed with
Zstandard twice, with and without the template as a raw dictionary: the more of the template the block
contains, the more bytes the dictionary saves. Templates are tried in descending order of bytes saved,
and a match is confirmed if a word-level diff finds few differences and none that changes the meaning.
"""

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    arrow_udf,
    col,
    get,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import from_arrow_type

from rollbook.llm.license_templates import SPDX_TAG, TEMPLATES, LicenseTemplate

_NOTICES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "saved_bytes": pa.int64(),
            "missing": pa.list_(pa.string()),
            "added": pa.list_(pa.string()),
        }
    )
)
_WORD_PATTERN = re.compile(r"\d+(?:\.\d+)+|[vV](?=\d)|[^\W_]+")
_ARTICLES = frozenset({"a", "an", "the"})
_VERSION_WORDS = frozenset({"v", "version"})
# Words that negate a grant or distinguish one license from another.
_DISTINGUISHING_WORDS = frozenset(
    {
        "affero",
        "lesser",
        "library",
        "mozilla",
        "never",
        "no",
        "non",
        "noncommercial",
        "not",
        "only",
    }
)
# Matches a negation directly before a notice, as in "is not released under the terms of the".
_NEGATION_PATTERN = re.compile(
    r"(?:\b(?:cannot|neither|never|no longer|nor|not)|n['’]t) +"
    r"(?:(?:an?|available|be|been|by|covered|distributed|licen[cs]ed|of|offered|provided|published|released|terms|the"
    r"|under)[\s*#/]+)*(?:https?://)?(?:www\.)?\Z",
    re.IGNORECASE,
)
_NEGATION_WINDOW_CHARS = 120
_IDENTIFIER_SUFFIX_PATTERN = re.compile(r"-[^\W_]")
# A number that starts the next sentence or list item must not be read as a license version.
_NEXT_LIST_ITEM_PATTERN = re.compile(r"licen[cs]e[^\w.\n]*[.\n]\W*\d+\Z", re.IGNORECASE)
# Capture the rest of an SPDX expression after its first license, as in "(MIT OR Apache-2.0) AND ISC", and each operand in it.
_SPDX_EXPRESSION_PATTERN = re.compile(
    rf"{SPDX_TAG}[ \t(]*[\w.+-]+((?:[ )]+(?:AND|OR|WITH)[ (]+[\w.+-]+)+)", re.IGNORECASE
)
_SPDX_OPERAND_PATTERN = re.compile(r"[ )](?:AND|OR)[ (]+([\w.+-]+)", re.IGNORECASE)
# A block is only diffed against a template if it saves at least this fraction of what the template saves on itself.
_MIN_SAVINGS_RATIO = 0.3
# Extra margin in a candidate block for words that are split into two tokens.
_MAX_SPLIT_WORDS = 2


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    tolerance: float = 0.1,
) -> DataFrame:
    """Add ``notices``, all license notices in ``text`` ordered by position, and ``license``, that of the best match.

    Each notice has its ``license``, ``start`` and ``end`` character offsets, the ``saved_bytes`` from
    compression, and the words ``missing`` or ``added`` relative to the template, which together may be at
    most a ``tolerance`` fraction of its words. Matching ignores case, punctuation, line breaks, interior
    words split in two, articles after "under" or "of", and "version" or "v" before a number. Matches
    negated within their sentence ("is not licensed under ...") are excluded. License URLs count as notices,
    as does each license in an SPDX expression. The best match saves the most bytes, with ties broken by
    earliest position. Null or empty text yields no notices and a null license. Rows are scanned independently.
    """

    @arrow_udf(from_arrow_type(_NOTICES_TYPE))
    def find_notices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _LicenseScanner(templates, tolerance)
        for texts in batches:
            yield pa.array(scanner.scan(texts), _NOTICES_TYPE)

    saved_bytes = col("notices.saved_bytes")
    best_license = get(
        "notices.license",
        array_position(saved_bytes, array_max(saved_bytes)).cast("int") - 1,
    )
    return docs.withColumn("notices", find_notices(make_valid_utf8("text"))).withColumn(
        "license", best_license
    )


def _normalize_word(word: str) -> str:
    return word.lower().replace("licence", "license").removesuffix(".0")


def _significant_word_indices(words: list[str]) -> list[int]:
    """Return the indices of all words except optional ones, as in "under (the) Apache License (version) 2"."""

    def is_optional(index: int) -> bool:
        if words[index] in _ARTICLES:
            return index > 0 and words[index - 1] in ("of", "under")
        return (
            words[index] in _VERSION_WORDS
            and index + 1 < len(words)
            and words[index + 1][0].isdigit()
        )

    return [index for index in range(len(words)) if not is_optional(index)]


def _build_compressor(dictionary: bytes | None = None) -> zstandard.ZstdCompressor:
    # Short notices rely on short matches, which Zstandard only searches for at higher compression levels.
    raw_dict = dictionary and zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(level=12, dict_data=raw_dict)


def _encode_block(words: list[str]) -> bytes:
    # Pad the end because Zstandard never starts a match in the last eight bytes of a block or dictionary.
    return f" {' '.join(words)} ........".encode()


class _CompiledTemplate:
    """A license template preprocessed for matching."""

    def __init__(
        self,
        template: LicenseTemplate,
        baseline_compressor: zstandard.ZstdCompressor,
        tolerance: float,
    ):
        self.license = template.license
        self.ends_in_identifier = template.ends_in_identifier
        self.words = [
            _normalize_word(word) for word in _WORD_PATTERN.findall(template.wording)
        ]
        self._telling_words = [
            self.words[index] for index in _significant_word_indices(self.words)
        ]
        self.allowance = int(tolerance * len(self.words))
        self._plain, self._primed = baseline_compressor, _build_compressor(
            _encode_block(self.words)
        )
        self.least_saving = _MIN_SAVINGS_RATIO * self.saving(self.words)

    def saving(self, words: list[str]) -> int:
        block = _encode_block(words)
        return len(self._plain.compress(block)) - len(self._primed.compress(block))

    def confirm(self, words: list[str]) -> tuple[int, int, list[str], list[str]] | None:
        """Return the first and last matched indices in ``words`` and the missing and added words, or None if no match."""
        indices = _significant_word_indices(words)
        if match := self._compare(
            self._telling_words, [words[index] for index in indices]
        ):
            return indices[match[0]], indices[match[1]], *match[2:]
        # An optional word that is split into two tokens only matches the full template.
        return self._compare(self.words, words)

    def _compare(
        self, template_words: list[str], words: list[str]
    ) -> tuple[int, int, list[str], list[str]] | None:
        matched_in_template = set()
        matched_in_text = set()
        for _, template_start, template_end, start, end in SequenceMatcher(
            None, template_words, words, autojunk=False
        ).get_opcodes():
            if "".join(template_words[template_start:template_end]) == "".join(
                words[start:end]
            ):
                matched_in_template.update(range(template_start, template_end))
                matched_in_text.update(range(start, end))
        if not matched_in_text:
            return None
        first = min(matched_in_text)
        last = max(matched_in_text)
        missing = [
            word
            for index, word in enumerate(template_words)
            if index not in matched_in_template
        ]
        added = [
            words[index] for index in range(first, last) if index not in matched_in_text
        ]
        changes_meaning = _DISTINGUISHING_WORDS.intersection(missing + added) or any(
            word[0].isdigit() for word in missing
        )
        return (
            None
            if changes_meaning or len(missing + added) > self.allowance
            else (first, last, missing, added)
        )


class _LicenseScanner:
    def __init__(self, templates: Sequence[LicenseTemplate], tolerance: float):
        baseline_compressor = _build_compressor()
        self._by_cue: dict[str, list[tuple[_CompiledTemplate, int]]] = {}
        for template in templates:
            compiled = _CompiledTemplate(template, baseline_compressor, tolerance)
            for index, word in enumerate(compiled.words):
                if word in template.cues:
                    self._by_cue.setdefault(word, []).append((compiled, index))
        self._any_cue = "|".join(
            rf"(^|[^a-z]){cue.replace('license', 'licen[cs]e')}([^a-z]|$)"
            for cue in self._by_cue
        )

    def scan(self, texts: pa.Array) -> list[list[dict]]:
        notices = [[] for _ in range(len(texts))]
        has_cue = pc.match_substring_regex(
            texts, self._any_cue, ignore_case=True
        ).fill_null(False)
        for row in np.flatnonzero(has_cue):
            text = texts[row].as_py()
            row_notices = [*self._notices(text), *self._later_operands(text)]
            notices[row] = sorted(row_notices, key=lambda notice: notice["start"])
        return notices

    def _later_operands(self, text: str) -> Iterator[dict]:
        """Yield notices for the licenses after the first in each SPDX expression, matching each as a standalone tag."""
        prefix = f"{SPDX_TAG} "
        for expression in _SPDX_EXPRESSION_PATTERN.finditer(text):
            for operand in _SPDX_OPERAND_PATTERN.finditer(text, *expression.span(1)):
                for notice in self._notices(prefix + operand[1]):
                    yield notice | {
                        "start": operand.start(1),
                        "end": operand.start(1) + notice["end"] - len(prefix),
                    }

    def _notices(self, text: str) -> Iterator[dict]:
        raw_words = _WORD_PATTERN.findall(text)
        normalized = {word: _normalize_word(word) for word in set(raw_words)}
        words = [normalized[word] for word in raw_words]
        is_matched = np.zeros(len(words), bool)
        matches = []
        for saved_bytes, start, stop, template in sorted(
            self._candidates(words), key=lambda candidate: -candidate[0]
        ):
            if match := template.confirm(words[start:stop]):
                first, last = start + match[0], start + match[1]
                if not is_matched[first : last + 1].any():
                    is_matched[first : last + 1] = True
                    matches.append((first, last, template, saved_bytes, *match[2:]))
        word_offsets = np.fromiter(
            map(re.Match.start, _WORD_PATTERN.finditer(text)),
            np.int64,
            len(words) if matches else 0,
        )
        for first, last, template, *match_details in matches:
            start = word_offsets[first]
            end = word_offsets[last] + len(raw_words[last])
            is_partial_identifier = (
                template.ends_in_identifier
                and _IDENTIFIER_SUFFIX_PATTERN.match(text, end)
            )
            is_negated = _NEGATION_PATTERN.search(
                text, max(start - _NEGATION_WINDOW_CHARS, 0), start
            )
            if not (
                is_partial_identifier
                or is_negated
                or _NEXT_LIST_ITEM_PATTERN.search(text, start, end)
            ):
                yield dict(
                    zip(
                        _NOTICES_TYPE.value_type.names,
                        (template.license, start, end, *match_details),
                    )
                )

    def _candidates(
        self, words: list[str]
    ) -> Iterator[tuple[int, int, int, _CompiledTemplate]]:
        """Align templates on each cue word and yield the blocks that meet the minimum compression savings."""
        for position, word in enumerate(words):
            for template, cue_index in self._by_cue.get(word, ()):
                margin = template.allowance + _MAX_SPLIT_WORDS
                start = max(position - cue_index - margin, 0)
                stop = position - cue_index + len(template.words) + margin
                if stop < len(words) and words[stop - 1] in _VERSION_WORDS:
                    stop += 1
                if (
                    saved_bytes := template.saving(words[start:stop])
                ) >= template.least_saving:
                    yield saved_bytes, start, stop, template
