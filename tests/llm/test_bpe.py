"""Test the token automaton against naive BPE, and text encoding against `tokenizers`."""

import random
from itertools import product

import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents,
    collect_by_doc_id,
    generate_text,
)
from trailmart.llm.bpe import with_decoded_text, with_token_ids
from trailmart.llm.bpe_automaton import TokenAutomaton
from trailmart.llm.queries import read


def merge_in_order(word, merges):
    tokens = list(word)
    for left, right, merged in merges:
        i = 0
        while i < len(tokens) - 1:
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [merged]
            i += 1
    return tokens


def random_merges(seed):
    rng = random.Random(seed)
    token_symbols = [(0,), (1,)]
    merges = []
    while len(merges) < 12:
        left, right = rng.choices(range(len(token_symbols)), k=2)
        merged_symbols = token_symbols[left] + token_symbols[right]
        if merged_symbols not in token_symbols and len(merged_symbols) <= 5:
            merges.append((left, right, len(token_symbols)))
            token_symbols.append(merged_symbols)
    return token_symbols, merges


@pytest.mark.parametrize("seed", range(20))
def test_automaton_encoding_and_acceptance_match_naive_bpe(seed):
    token_symbols, merges = random_merges(seed)
    automaton = TokenAutomaton([0, 1], merges)
    for word in product([0, 1], repeat=9):
        assert automaton.encode(word) == merge_in_order(word, merges)
    for tokens in product(range(len(token_symbols)), repeat=3):
        word = [symbol for token in tokens for symbol in token_symbols[token]]
        assert automaton.accepts(tokens) == (
            merge_in_order(word, merges) == list(tokens)
        )


def test_rejects_merges_that_produce_duplicate_tokens():
    with pytest.raises(ValueError, match="new token"):
        TokenAutomaton([0], [(0, 0, 1), (1, 0, 2), (0, 1, 2)])


def assert_equals_library(docs, vocabulary):
    reference_tokenizer = Tokenizer.from_str(vocabulary.definition)
    for row in with_decoded_text(
        with_token_ids(docs, vocabulary), vocabulary
    ).collect():
        expected_ids = reference_tokenizer.encode(
            row.text or "", add_special_tokens=False
        ).ids
        assert row.token_ids == expected_ids, ascii(row.text)[:200]
        assert row.decoded == reference_tokenizer.decode(
            expected_ids, skip_special_tokens=False
        )


def test_matches_tokenizers_on_edge_case_and_long_texts(spark, vocabulary):
    rng = random.Random(1)
    characters = [
        chr(code_point) for code_point in (*range(0x3400), *range(0x1F600, 0x1F650))
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "It's  they'LL 12.5%!<|endoftext|>x <|ENDOFTEXT|> <|startoftext|>",
    ]
    texts += ["".join(rng.choices(characters + [" "] * 2000, k=80)) for _ in range(300)]
    texts += ["".join(rng.choices(characters[:256], k=80)) for _ in range(100)]
    texts += [
        generate_text(rng, 100_000),
        generate_text(rng, 10_000).replace(" ", ""),
        "!" * 50_001,
    ]
    assert_equals_library(create_documents(spark, texts), vocabulary)


def test_matches_tokenizers_on_small_dataset(spark, small_dataset, vocabulary):
    assert_equals_library(read(spark, small_dataset), vocabulary)


def test_decoding_skips_invalid_token_ids(spark, vocabulary):
    token_id_lists = [None, [], [None, -4, 320, 49_408, 10**6, 320]]
    df = spark.createDataFrame(
        list(enumerate(token_id_lists)), "doc_id INT, token_ids ARRAY<INT>"
    )
    decoded = [
        row.decoded for row in collect_by_doc_id(with_decoded_text(df, vocabulary))
    ]
    assert decoded == ["", "", "a</w> a</w>"]
