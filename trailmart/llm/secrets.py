"""Detect and redact credentials using regex patterns and entropy.

All logic is row-level Spark SQL expressions, so there is no shuffle and no Python on the
executors. Positions are zero-based code point offsets, and ends are exclusive.
"""

import codecs
import operator
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SecretPattern:
    """A regex rule: the capture `group` is a secret if it has at least `min_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """An entropy rule: a run of `alphabet` is a secret if any window reaches `min_bits` per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)

CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, window=20, min_bits=3.0),
    CharacterClass(
        "entropy_base64",
        string.ascii_letters + string.digits + "+/_-",
        window=20,
        min_bits=3.9,
    ),
)

# Known false positives: strings that can have high entropy but are not random.
ALLOW_LIST = (
    r"^(?:[A-Z]?[a-z]++|[A-Z]++|[0-9]++)$",  # one word or number
    r"^[/_-]*+(?:(?:[A-Z]?[a-z]++|[A-Z]++|[0-9])[0-9]*+(?:[/_+-]++|$))++$",  # a path or slug
    r"^(?:[A-Z]?[a-z]{2,}+)++[0-9]*+$",  # an identifier in camel case
    r"(?i)^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",  # a UUID
    r"(?i)example|placeholder|changeme|abcdefgh|0123456789",  # sample values and alphabets
)

_SPANS_TYPE = "ARRAY<STRUCT<start: INT, end: INT>>"


def with_secrets(
    docs: DataFrame,
    *,
    shapes: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a `secrets` column with the `kind`, `start` and `end` of every secret in `text`.

    Each kind is matched independently, leftmost first and without overlaps, so one secret may be
    reported under several kinds. Results are sorted by start, then by rule order. A string that
    matches an `allow_list` pattern is exempt from entropy detection, but not from the regex rules
    in `shapes`. A null or empty text has no secrets.

    A regex rule's span covers only the secret value, which is what redaction should hide. With
    `whole_matches` it covers the full match, such as `token = "` and the value.
    """
    text = F.coalesce("text", F.lit(""))
    spans_by_rule = [_find_pattern_spans(text, rule, whole_matches) for rule in shapes]
    spans_by_rule += [
        _find_high_entropy_spans(text, char_class, allow_list) for char_class in classes
    ]
    kinds = F.lit([rule.kind for rule in (*shapes, *classes)])
    ranked_spans = F.transform(
        F.array(*spans_by_rule),
        lambda spans, rank: F.transform(
            spans, lambda span: _struct(start=span.start, rank=rank, end=span.end)
        ),
    )
    secrets = F.transform(
        F.sort_array(F.flatten(ranked_spans)),
        lambda span: _struct(kind=kinds[span.rank], start=span.start, end=span.end),
    )
    return docs.withColumn("secrets", secrets)


def redact_spans(text: Column, secrets: Column, marker: str = "[SECRET]") -> Column:
    """Replace each group of overlapping `secrets` in `text` with one `marker`, preserving nulls."""
    # UTF-32 is fixed-width, so the cost of a substring depends on its length and not its offset.
    encoded = F.encode(text, "UTF-32")
    byte_order_mark = F.lit(codecs.BOM_UTF32_BE)
    running_max_ends = _prefix_scan(
        F.transform(secrets, lambda span: span.end), F.greatest
    )
    gaps = F.zip_with(
        F.array_prepend(running_max_ends, 0),
        F.array_append(F.transform(secrets, lambda span: span.start), F.length(text)),
        lambda start, end: _struct(start=start, end=end),
    )

    def extract_segments(utf32_bytes: Column) -> Column:
        def decode_segment(gap: Column) -> Column:
            segment = F.substring(
                utf32_bytes, gap.start * 4 + 1, (gap.end - gap.start) * 4
            )
            return F.decode(F.concat(byte_order_mark, segment), "UTF-32")

        return F.transform(
            F.filter(gaps, lambda gap: gap.start <= gap.end), decode_segment
        )

    return F.when(
        F.size(secrets) > 0, F.array_join(_let(encoded, extract_segments), marker)
    ).otherwise(text)


def max_window_entropy(value: Column, char_class: CharacterClass) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over sliding windows of `value`.

    With c the count of each character in a window of n, the entropy is log n - sum(c log c) / n.
    Sliding the window changes two counts, so only two terms of that sum need updating.
    """
    window = char_class.window

    def entropy_term(count: Column) -> Column:
        return count * F.log2(F.greatest(count, F.lit(1)))

    def min_window_sum(codes: Column) -> Column:
        def slide_window(state: Column, position: Column) -> Column:
            # `outgoing` is null until the first window is full.
            incoming = codes[position]
            outgoing = F.get(codes, position - window)
            n_in = state.counts[incoming]
            n_out = F.get(state.counts, outgoing)
            delta = (
                entropy_term(n_in + 1)
                - entropy_term(n_in)
                + F.coalesce(entropy_term(n_out - 1) - entropy_term(n_out), F.lit(0))
            )
            total = state.total + F.when(incoming == outgoing, 0).otherwise(delta)
            counts = F.transform(
                state.counts,
                lambda count, code: (
                    count
                    + (code == incoming).cast("int")
                    - code.eqNullSafe(outgoing).cast("int")
                ),
            )
            min_total = F.when(position >= window - 1, F.least(state.lowest, total))
            return _struct(counts=counts, total=total, lowest=min_total)

        initial_state = _struct(
            counts=F.array_repeat(F.lit(0), len(char_class.alphabet)),
            total=F.lit(0.0),
            lowest=F.lit(None).cast("double"),
        )
        return F.aggregate(
            F.sequence(F.lit(0), F.size(codes) - 1), initial_state, slide_window
        ).lowest

    alphabet = F.lit(char_class.alphabet)
    codes = F.transform(
        F.split(value, ""), lambda character: F.position(character, alphabet) - 1
    )
    return log2(window) - _let(codes, min_window_sum) / window


def _find_pattern_spans(
    text: Column, rule: SecretPattern, whole_matches: bool
) -> Column:
    """Find the spans matching a regex rule. Its capture group must end where the match ends."""
    return _find_match_spans(
        text,
        rule.pattern,
        rule.group,
        lambda value: F.length(value) >= rule.min_length,
        whole_matches,
    )


def _find_high_entropy_spans(
    text: Column, char_class: CharacterClass, allow_list: Sequence[str]
) -> Column:
    def is_secret(value: Column) -> Column:
        is_allowed = F.array_contains(
            F.array(F.lit(False), *map(value.rlike, allow_list)), True
        )
        return ~is_allowed & (
            max_window_entropy(value, char_class) >= char_class.min_bits
        )

    pattern = f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}"
    return _find_match_spans(text, pattern, 0, is_secret)


def _find_match_spans(
    text: Column,
    pattern: str,
    group: int,
    predicate: Callable[[Column], Column],
    whole_matches: bool = False,
) -> Column:
    """Find the spans of trailing `group` values that satisfy `predicate`, or of their whole matches.

    Spark returns the matches and the gaps between them, so offsets are derived from their lengths.
    """

    def compute_spans(values: Column) -> Column:
        matches = F.regexp_extract_all(text, F.lit(pattern), 0)
        offset_deltas = F.zip_with(
            F.slice(F.split(text, pattern), 1, F.size(values)),
            matches,
            lambda gap, match: F.length(gap) + F.length(match),
        )
        candidate_spans = F.zip_with(
            matches if whole_matches else values,
            _prefix_scan(offset_deltas, operator.add),
            lambda match, end: _struct(start=end - F.length(match), end=end),
        )
        spans = F.zip_with(
            values, candidate_spans, lambda value, span: F.when(predicate(value), span)
        )
        accepted_spans = F.filter(spans, lambda span: span.isNotNull())
        return F.when(F.size(values) > 0, accepted_spans).otherwise(
            F.array().cast(_SPANS_TYPE)
        )

    return _let(F.regexp_extract_all(text, F.lit(pattern), group), compute_spans)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive prefix scan in log n passes, doubling the stride on each."""

    def scan_step(totals: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            totals,
            lambda total, i: F.coalesce(
                combine(F.get(totals, i - stride), total), total
            ),
        )

    def scan(initial_values: Column) -> Column:
        levels = F.sequence(F.lit(0), F.log2(F.size(initial_values) + 1).cast("int"))
        return F.aggregate(levels, initial_values, scan_step)

    return _let(values, scan)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once however often it is referenced."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def _struct(**fields: Column) -> Column:
    return F.struct(*[value.alias(name) for name, value in fields.items()])
