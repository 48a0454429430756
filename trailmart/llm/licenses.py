"""Detect license texts and notices with compression-based template matching.

The words around keywords such as "license" form candidate blocks. Each block is compressed once
without a dictionary and once with each template as a raw zstandard dictionary. The templates that
save the most bytes are then verified with a word-level diff, because licenses that compress
similarly may differ only by a version number or a "not".
"""

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmart.llm.arrays import merge_spans
from trailmart.llm.license_templates import TEMPLATES, LicenseTemplate
from trailmart.llm.texts import Columns, with_computed_columns

LICENSE_KEYWORD_PATTERN = (
    r"(?i)licen[sc]e|copyright|permission|redistribut|warrant|public\s+domain|creative\s+commons"
    r"|cc[\s-]+by|cc0|rights\W+reserved|liab(?:le|ility)|commercial"
)

# Stop words vary freely between notices; significant words change a license's identity or terms.
_STOP_WORDS = frozenset("a an the of terms v version".split())
_SIGNIFICANT_WORD = re.compile(
    r"no|not|non|nor|only|later|lesser|affero|noncommercial|[0-9.]+"
)

_WORD = re.compile(r"[0-9]+(?:\.[0-9]+)*|[^\W\d_]+")
_NUMBERED_ITEM = re.compile(r"(?m)^[^\w\n]*+[0-9][.)](?=\s)")
_CONTEXT_MARGIN = 400
_SCHEMA = """licenses ARRAY<STRUCT<
    start: INT, end: INT, license: STRING, saved_bytes: INT, differences: ARRAY<STRING>>>"""


class _LicenseMatch(NamedTuple):
    start: int
    end: int
    license: str
    saved_bytes: int
    differences: list[str]


def with_licenses(
    docs: DataFrame,
    *,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    cues: str = LICENSE_KEYWORD_PATTERN,
    min_saving: float = 0.25,
    max_changed: float = 0.1,
) -> DataFrame:
    """Add a `licenses` column listing the license matches in `text` in order (empty for null text).

    Each match has a `license`, `start` and `end` offsets in code points, `saved_bytes`, and its
    `differences` from the template as "template words -> words found". A template is a candidate
    for a block if it saves at least `min_saving` times the bytes it saves on its own text. It
    matches if the fraction of changed words is at most `max_changed` and none is significant, such
    as a number or a negation. Case, punctuation and layout are ignored. Every template must contain
    a match for the `cues` regex every few lines.
    """

    def scan_batch(texts: pa.Array) -> Columns:
        scanner = _LicenseScanner(templates, cues, min_saving, max_changed)
        return {
            "licenses": [
                scanner.scan(text) if text else [] for text in texts.to_pylist()
            ]
        }

    return with_computed_columns(
        docs, F.when(F.col("text").rlike(cues), F.col("text")), scan_batch, _SCHEMA
    )


class _LicenseScanner:
    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        cues: str,
        min_saving: float,
        max_changed: float,
    ):
        self._cues = re.compile(cues)
        self._max_changed = max_changed
        self._names = [template.license for template in templates]
        self._wordings = [_words(template.text)[0] for template in templates]
        self._longest = max(
            (2 * len(template.text) for template in templates), default=1
        )
        self._plain = _make_compressor()
        self._primed = [
            _make_compressor(_encode_words(words)) for words in self._wordings
        ]
        self._least_savings = [
            min_saving
            * (len(self._plain.compress(encoded)) - len(compressor.compress(encoded)))
            for encoded, compressor in zip(
                map(_encode_words, self._wordings), self._primed, strict=True
            )
        ]

    def scan(self, text: str) -> list[_LicenseMatch]:
        """Return the matches from all blocks, keeping the earliest when matches overlap."""
        matches = [
            match
            for start, end in self._blocks(text)
            for match in self._in_block(*_words(text[start:end], start))
        ]
        non_overlapping: list[_LicenseMatch] = []
        for match in sorted(matches, key=lambda match: (match.start, -match.end)):
            if not non_overlapping or match.start >= non_overlapping[-1].end:
                non_overlapping.append(match)
        return non_overlapping

    def _blocks(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield spans around keywords, chunking long ones with enough overlap for any template."""
        hits = np.array([hit.start() for hit in self._cues.finditer(text)], np.int64)
        for start, end in np.column_stack(
            merge_spans(hits - _CONTEXT_MARGIN, hits + _CONTEXT_MARGIN)
        ).tolist():
            for chunk_start in range(
                start, max(end - self._longest, start + 1), self._longest
            ):
                yield max(chunk_start, 0), min(chunk_start + 2 * self._longest, end)

    def _in_block(
        self, words: list[str], spans: list[tuple[int, int]]
    ) -> Iterator[_LicenseMatch]:
        """Yield the highest-ranked verified match, then recurse on the words to either side.

        If a template is rejected for a significant change, its prefixes cannot match there either.
        """
        rejected: list[tuple[int, list[str]]] = []
        for saved_bytes, index in self._ranking(words):
            template = self._wordings[index]
            if match := _match_template(template, words, self._max_changed):
                start, end, differences, is_significant = match
                rejected_prefixes = [
                    (pos, tokens[: len(template)]) for pos, tokens in rejected
                ]
                if is_significant or (start, template) in rejected_prefixes:
                    rejected.append((start, template))
                    continue
                name = self._names[index]
                yield _LicenseMatch(
                    spans[start][0], spans[end - 1][1], name, saved_bytes, differences
                )
                for side in (slice(start), slice(end, None)):
                    yield from self._in_block(words[side], spans[side])
                return

    def _ranking(self, words: list[str]) -> list[tuple[int, int]]:
        """Return (bytes saved, template index) for each candidate, in descending order."""
        block = _encode_words(words)
        baseline_size = len(self._plain.compress(block))
        savings = [
            baseline_size - len(compressor.compress(block))
            for compressor in self._primed
        ]
        candidates = [
            i for i, saved in enumerate(savings) if saved >= self._least_savings[i]
        ]
        return sorted(((savings[i], i) for i in candidates), reverse=True)


def _words(text: str, offset: int = 0) -> tuple[list[str], list[tuple[int, int]]]:
    """Tokenize `text` into normalized words and their spans, minus stop words and list numbers."""
    cleaned = _NUMBERED_ITEM.sub(lambda match: " " * len(match[0]), text)
    matches = [
        word for word in _WORD.finditer(cleaned) if word[0].lower() not in _STOP_WORDS
    ]
    words = [
        word[0].lower().replace("licence", "license").removesuffix(".0")
        for word in matches
    ]
    return words, [(offset + word.start(), offset + word.end()) for word in matches]


def _encode_words(words: list[str]) -> bytes:
    """Encode each word followed by its checksum, so even "CC BY" yields a measurable saving."""
    return b"".join(word + crc32(word).to_bytes(4) for word in map(str.encode, words))


def _make_compressor(dictionary: bytes = b"") -> zstandard.ZstdCompressor:
    raw_dict = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(level=3, dict_data=raw_dict if dictionary else None)


def _match_template(
    template: list[str], words: list[str], max_changed: float
) -> tuple[int, int, list[str], bool] | None:
    """Fuzzy-match `template` against `words`.

    Returns (start, end, differences, whether a significant word changed), or None if there is no
    match within the `max_changed` tolerance.
    """
    max_edits = int(max_changed * len(template))
    template_pos, text_pos, size = SequenceMatcher(
        None, template, words, autojunk=False
    ).find_longest_match()
    if not size:
        return None
    offset = max(text_pos - template_pos - max_edits, 0)
    window = words[offset : text_pos - template_pos + len(template) + max_edits]
    matches = SequenceMatcher(
        None, template, window, autojunk=False
    ).get_matching_blocks()[:-1]
    start = matches[0].b
    end = matches[-1].b + matches[-1].size
    aligned = window[start:end]
    opcodes = SequenceMatcher(None, template, aligned, autojunk=False).get_opcodes()
    edits = [
        (template[i1:i2], aligned[j1:j2])
        for tag, i1, i2, j1, j2 in opcodes
        if tag != "equal"
    ]
    if sum(max(map(len, edit)) for edit in edits) > max_edits:
        return None
    is_significant = any(
        _SIGNIFICANT_WORD.fullmatch(word) for old, new in edits for word in old + new
    )
    differences = [f"{' '.join(old)} -> {' '.join(new)}".strip() for old, new in edits]
    return offset + start, offset + end, differences, is_significant
