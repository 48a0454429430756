"""Word and stem extraction and dense features for the toxicity model."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trailmart.llm.arrays import mix64, sizes_to_offsets
from trailmart.llm.texts import Texts, Words

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = (
    "you your yours yourself yourselves u ur du dich dir dein deine euch "
    "tu te toi ton ta tes vous votre vos tú ti tus usted ustedes vosotros"
)

# A word counts towards every threshold that its lexicon weight meets or exceeds.
_WEIGHT_THRESHOLDS = (0.0, 0.35, 0.5, 0.65, 0.8)
_STEM_BYTES = range(4, 9)
_PROXIMITY_WORDS = 5
_FILTER_BITS = 20

# Leetspeak substitutions: digits and symbols that replace letters in obfuscated words.
_STAND_INS = b"013457@$!"
_STOOD_FOR = b"oieastasi"
_DEOBFUSCATION_TABLE = np.frombuffer(bytes.maketrans(_STAND_INS, _STOOD_FOR), np.uint8)


class NormalizedWords:
    """The words in a batch of texts, lowercased, deobfuscated and stripped of punctuation."""

    def __init__(self, texts: pa.Array):
        self.texts = Texts(pc.utf8_lower(texts))
        data = self.texts.data
        is_letter = (data - ord("a") < 26) | (data >= 0x80)
        # In UTF-8, Latin-1 symbols start with 0xC2, and general punctuation and symbols with 0xE2.
        for lead_byte, n_bytes in ((0xC2, 2), (0xE2, 3)):
            is_letter[
                np.flatnonzero(data == lead_byte)[:, None] + np.arange(n_bytes)
            ] = False
        candidates = np.flatnonzero(self.texts.among(_STAND_INS + b"*"))
        is_digit = data[candidates] - ord("0") < 10
        self.disguises = candidates[
            is_letter[candidates + 1] & (is_letter[candidates - 1] | is_digit)
        ]
        data[self.disguises] = _DEOBFUSCATION_TABLE[data[self.disguises]]
        is_letter[self.disguises] = True
        self.words = self.texts.words(is_letter)

    def terms(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word positions and hashes, first for whole words and then for each stem length."""
        sizes = self.words.ends - self.words.starts
        prefixes = self.texts.numbers(np.uint64)[self.words.starts]
        yield np.arange(len(sizes)), self.words.hashes
        for stem_bytes in _STEM_BYTES:
            positions = np.flatnonzero(sizes > stem_bytes)
            yield positions, mix64(
                mix64(prefixes[positions] << np.uint64(64 - 8 * stem_bytes))
            )


class Lexicon:
    """Word and stem hashes, each weighted from 0 to 1 by how strongly it indicates toxicity."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray):
        order = np.argsort(terms)
        self._terms = terms[order]
        self._weights = weights[order]

    def weigh(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and weights of the `terms` found in the lexicon."""
        prefilter = np.zeros(1 << _FILTER_BITS, bool)
        prefilter[self._terms >> 64 - _FILTER_BITS] = True
        candidates = np.flatnonzero(prefilter[terms >> 64 - _FILTER_BITS])
        lexicon_idx = np.searchsorted(self._terms, terms[candidates]).clip(
            max=len(self._terms) - 1
        )
        is_match = self._terms[lexicon_idx] == terms[candidates]
        return candidates[is_match], self._weights[lexicon_idx[is_match]]


def extract_toxicity_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return a feature matrix with one row per text."""
    normalized = NormalizedWords(texts)
    words = normalized.words
    weights = np.zeros(len(words.hashes))
    for positions, terms in normalized.terms():
        matches, term_weights = lexicon.weigh(terms)
        np.maximum.at(weights, positions[matches], term_weights)
    return np.column_stack(
        [
            *_lexicon_densities(words, weights),
            *_second_person_rates(words, weights),
            *_style_rates(Texts(texts), normalized),
        ]
    )


def _lexicon_densities(words: Words, weights: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the maximum weight, then the match rate and distinct match count at each threshold."""
    matches = np.flatnonzero(weights)
    _, first_per_text = np.unique(
        words.hashes[matches] + mix64(words.owners[matches]), return_index=True
    )
    distinct = matches[first_per_text]
    max_weights = np.zeros(len(words.counts))
    np.maximum.at(max_weights, words.owners[matches], weights[matches])
    yield max_weights
    for threshold in _WEIGHT_THRESHOLDS:
        yield words.count(matches[weights[matches] >= threshold]) / np.maximum(
            words.counts, 1
        )
        yield words.count(distinct[weights[distinct] >= threshold])


def _second_person_rates(words: Words, weights: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the rate of second-person pronouns and the fraction of lexicon matches near one."""
    is_pronoun = np.isin(
        words.hashes, Texts(pa.array([SECOND_PERSON_PRONOUNS])).words().hashes
    )
    matches = np.flatnonzero(weights)
    prefix_sums = sizes_to_offsets(is_pronoun)
    starts = np.maximum(
        matches - _PROXIMITY_WORDS, words.offsets[words.owners[matches]]
    )
    ends = np.minimum(
        matches + _PROXIMITY_WORDS + 1, words.offsets[words.owners[matches] + 1]
    )
    yield words.count(is_pronoun) / np.maximum(words.counts, 1)
    yield words.count(matches[prefix_sums[ends] > prefix_sums[starts]]) / np.maximum(
        words.count(matches), 1
    )


def _style_rates(texts: Texts, normalized: NormalizedWords) -> Iterator[np.ndarray]:
    """Yield capitals and punctuation per byte, then obfuscated and tripled letters per word."""
    n_bytes = np.maximum(texts.sizes, 1)
    n_words = np.maximum(normalized.words.counts, 1)
    yield texts.count(texts.data - ord("A") < 26) / n_bytes
    yield texts.count(texts.among(b"!?")) / n_bytes
    yield texts.count(texts.among(b"#$%&*@")) / n_bytes
    yield np.bincount(
        normalized.texts.owners(normalized.disguises), minlength=len(texts)
    ) / n_words
    data = normalized.texts.data
    is_tripled = (
        (data[:-2] == data[1:-1])
        & (data[:-2] == data[2:])
        & (data[:-2] - ord("a") < 26)
    )
    yield normalized.texts.count(is_tripled) / n_words
