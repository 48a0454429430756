"""Byte-pair encoding (BPE) and decoding for vocabularies with an end-of-word suffix."""

import json
import re
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trailmart.llm.arrays import to_lists
from trailmart.llm.bpe_automaton import TokenAutomaton
from trailmart.llm.texts import Columns, with_computed_columns

_WORD_CACHE_SIZE = 400_000

# Byte-level vocabularies map these bytes to themselves and the rest to code points from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# These Latin characters are non-combining and classified the same in every Unicode version.
_LATIN_CODE_POINTS = range(0x21, 0x250)


class Vocabulary:
    """A byte-level BPE vocabulary loaded from a `tokenizer.json` file.

    The model must use an end-of-word suffix and drop whitespace. The file is read on the driver,
    so executors do not need a copy.
    """

    def __init__(self, path: str | Path):
        self.definition = Path(path).read_text(encoding="utf-8")
        match json.loads(self.definition):
            case {
                "model": {"type": "BPE", "end_of_word_suffix": str(word_end)} as model,
                "pre_tokenizer": {
                    "pretokenizers": [
                        {
                            "pattern": {"Regex": pattern},
                            "behavior": "Removed",
                            "invert": True,
                        },
                        {
                            "type": "ByteLevel",
                            "add_prefix_space": False,
                            "use_regex": False,
                        },
                    ]
                },
                "decoder": None,
                "added_tokens": added_tokens,
            }:
                self.word_end = word_end
                self.word_pattern = pattern
            case _:
                raise ValueError(f"{path} is not a byte-level BPE model with word ends")
        self.special: dict[str, int] = {
            token["content"]: token["id"] for token in added_tokens
        }
        self.ids: dict[str, int] = model["vocab"] | self.special
        merge_pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self.merges = [
            (self.ids[left], self.ids[right], self.ids[left + right])
            for left, right in merge_pairs
        ]

    def labels(self) -> list[str]:
        """Return the token strings, indexed by token id."""
        id_to_token = {token_id: token for token, token_id in self.ids.items()}
        return [id_to_token[token_id] for token_id in range(len(id_to_token))]

    def byte_ids(self, suffix: str = "") -> list[int]:
        """Return the token id of each byte. Pass `word_end` as the suffix for word-final bytes."""
        non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        remapped = {byte: 0x100 + index for index, byte in enumerate(non_printable)}
        return [self.ids[chr(remapped.get(byte, byte)) + suffix] for byte in range(256)]


def with_token_ids(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `token_ids`, the encoding of the full `text`. Null or empty text yields no tokens.

    Special tokens are not inserted, but any that appear literally in the text are recognized.
    """
    return with_computed_columns(
        docs_df, "text", _Encoder(vocabulary), "token_ids ARRAY<INT>"
    )


def with_decoded_text(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `decoded`, the space-separated tokens of `token_ids`, including end-of-word suffixes.

    Null and unknown ids are skipped, and a null array decodes to an empty string.
    """
    id_to_token = F.split(F.lit("\n".join(vocabulary.labels())), "\n")
    tokens = F.transform("token_ids", lambda token_id: F.get(id_to_token, token_id))
    return df.withColumn("decoded", F.concat_ws(" ", tokens))


class _WordSplitter:
    """Normalizes and pre-tokenizes text chunks into space-separated words and special tokens."""

    def __init__(self, vocabulary: Vocabulary):
        tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer[0]
        self._word_pattern = vocabulary.word_pattern
        special_patterns = [
            re.escape(token)
            for token in sorted(vocabulary.special, key=len, reverse=True)
        ]
        self._special = re.compile(f"({'|'.join(special_patterns) or '(?!)'})")
        latin_chars = [chr(code_point) for code_point in _LATIN_CODE_POINTS]
        fast_path_chars = "".join(
            char
            for char, lowercased in zip(
                latin_chars, pc.utf8_lower(latin_chars).to_pylist(), strict=True
            )
            if self._normalizer.normalize_str(char) == lowercased
        )
        self._unusual = "|".join(
            [f"[^{re.escape(fast_path_chars)}]", *special_patterns]
        )

    def split(self, chunks: pa.Array) -> pa.Array:
        """Split Latin chunks on a vectorized fast path; fall back to the tokenizer for the rest."""
        fast_path_results = pc.replace_substring_regex(
            pc.utf8_lower(chunks), self._word_pattern, r"\0 "
        )
        needs_fallback = pc.match_substring_regex(chunks, self._unusual)
        fallback_results = [
            self._by_rules(chunk) for chunk in chunks.filter(needs_fallback).to_pylist()
        ]
        return pc.replace_with_mask(
            fast_path_results,
            needs_fallback,
            pa.array(fallback_results, fast_path_results.type),
        )

    def _by_rules(self, chunk: str) -> str:
        parts = self._special.split(chunk)
        for index in range(0, len(parts), 2):
            words = self._splitter.pre_tokenize_str(
                self._normalizer.normalize_str(parts[index])
            )
            parts[index] = " ".join(word for word, _ in words)
        return " ".join(parts)


class _Encoder:
    """Splits texts into chunks on ASCII whitespace, chunks into words, and words into tokens.

    Within a batch, each distinct chunk is split once and each distinct word is encoded once.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._splitter = _WordSplitter(vocabulary)
        self._special = vocabulary.special
        self._inner = vocabulary.byte_ids()
        self._final = vocabulary.byte_ids(vocabulary.word_end)
        self._automaton = TokenAutomaton(self._inner + self._final, vocabulary.merges)
        self._known: dict[str, bytes] = {}

    def __call__(self, texts: pa.Array) -> Columns:
        chunks, chunk_indices = _distinct_parts(texts.fill_null(""))
        words, word_indices = _distinct_parts(self._splitter.split(chunks))
        word_cache = self._known
        encoded = [
            word_cache.get(word) or self._encode(word) for word in words.to_numpy(False)
        ]
        token_ids = np.frombuffer(b"".join(encoded), np.intc)
        word_token_ids = to_lists(
            token_ids, np.fromiter(map(len, encoded), np.int64) // token_ids.itemsize
        )
        return {
            "token_ids": _gather(chunk_indices, _gather(word_indices, word_token_ids))
        }

    def _encode(self, word: str) -> bytes:
        if word in self._special:
            token_ids = [self._special[word]]
        else:
            word_bytes = word.encode()
            symbols = [self._inner[byte] for byte in word_bytes[:-1]]
            token_ids = self._automaton.encode(
                symbols + [self._final[byte] for byte in word_bytes[-1:]]
            )
        if len(self._known) >= _WORD_CACHE_SIZE:
            self._known.clear()
        encoded = self._known[word] = array("i", token_ids).tobytes()
        return encoded


def _distinct_parts(texts: pa.Array) -> tuple[pa.Array, pa.ListArray]:
    """Split on ASCII whitespace and return the distinct parts and each text's indices into them."""
    split_texts = pc.ascii_split_whitespace(texts)
    parts = split_texts.flatten().dictionary_encode()
    return parts.dictionary, pa.ListArray.from_arrays(
        split_texts.offsets, parts.indices
    )


def _gather(indices: pa.ListArray, lists: pa.ListArray) -> pa.ListArray:
    """Concatenate the entries of `lists` selected by each row of `indices`."""
    selected = lists.take(indices.values)
    return pa.ListArray.from_arrays(
        selected.offsets.take(indices.offsets), selected.values
    )
