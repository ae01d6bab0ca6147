"""Tests for token encoding, decoding and counting, checked against the tokenizers library."""

from __future__ import annotations

import os
import random

import pytest

from hailgrid.llm import bpe, queries
from hailgrid.llm.pre_tokens import frequent_pre_tokens
from hailgrid.llm.token_counts import count_tokens
from hailgrid.llm.word_tokenizer import load_tokenizer
from tests.llm import brute_force
from tests.llm.corpora import BLANK_TEXTS, assert_columns_preserved, corpus, random_text
from tests.support.plans import get_physical_plan
from tests.support.session import frame, collect_sorted_tuples

# Edge cases for normalization, pre-tokenization and special-token handling.
FRAGMENTS = [
    *(
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|",
        "|>",
        "'s",
        "'LL",
        "'",
        "it",
        "Word",
        "12",
        "½",
        ".",
        ",",
        "?!",
        ";:",
    ),
    *("é", "e\u0301", "\u0301", "\u0338", "İ", "ΑΣ", "ß", "\u0958", "東京", "😀"),
    *("\0", "\x1c", "\x85", "\xa0", "\u2003"),
    *(
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "\x0c",
        "fifteen_bytes_x",
        "sixteenbyteswordy",
    ),
]


@pytest.fixture(scope="module")
def odd_docs():
    rng = random.Random(1)
    fuzzed_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(120))) for _ in range(300)
    ]
    long_text = random_text(2, 50) + " and so on." * 60_000 + " " + "ab" * 5000
    same_id_docs = [
        (400, random_text(3, 20)),
        (400, random_text(3, 20)),
        (400, random_text(3, 21)),
    ]
    return [(None, long_text), *enumerate([*BLANK_TEXTS, *fuzzed_texts]), *same_id_docs]


def test_sample_digests_and_counts_match_reference(
    spark, sample_dir, sample_docs, tokenizer
):
    expected = [
        (doc_id, text, *brute_force.tokens(tokenizer, text))
        for doc_id, text in sample_docs
    ]
    assert collect_sorted_tuples(queries.token_digests(spark, sample_dir)) == [
        (doc_id, len(ids), brute_force.digest(id_bytes), brute_force.digest(decoded))
        for doc_id, _, ids, id_bytes, decoded in expected
    ]
    counts = queries.token_counts(spark, sample_dir)
    assert collect_sorted_tuples(counts) == [
        (doc_id, len(text.encode()), len(ids), len(ids) > 2048)
        for doc_id, text, ids, *_ in expected
    ]
    assert "Exchange" not in get_physical_plan(counts)


@pytest.mark.parametrize("broadcast_words", [1, 200, 1 << 16])
def test_encodes_and_decodes_edge_case_rows(
    spark, tokenizer, odd_docs, broadcast_words
):
    encoded = bpe.encode(corpus(spark, odd_docs), tokenizer, broadcast_words)
    actual = collect_sorted_tuples(
        bpe.decode(encoded, tokenizer), "doc_id", "ids", "id_bytes", "decoded"
    )
    assert actual == [
        (doc_id, *brute_force.tokens(tokenizer, text)) for doc_id, text in odd_docs
    ]


def test_decoding_skips_null_and_unknown_ids(spark, tokenizer):
    ids = frame(
        spark,
        "doc_id long, ids array<int>",
        enumerate([None, [], [0, None, 99_999, 49_407]]),
    )
    decoded = bpe.decode(corpus(spark, enumerate("abc")).join(ids, "doc_id"), tokenizer)
    assert collect_sorted_tuples(decoded, "doc_id", "decoded") == [
        (0, ""),
        (1, ""),
        (2, "! <|endoftext|>"),
    ]
    assert_columns_preserved(decoded, "ids", "decoded")


@pytest.mark.parametrize(
    ("table_entries", "cache_entries"), [(1, 0), (50, 20), (1 << 16, 1 << 16)]
)
def test_counts_tokens_in_edge_case_rows(
    spark, tokenizer, odd_docs, table_entries, cache_entries
):
    result = count_tokens(
        corpus(spark, odd_docs), tokenizer, table_entries, cache_entries
    )
    assert collect_sorted_tuples(result, "doc_id", "n_bytes", "n_tokens") == [
        (
            doc_id,
            len((text or "").encode()),
            len(brute_force.tokens(tokenizer, text)[0]),
        )
        for doc_id, text in odd_docs
    ]
    assert_columns_preserved(result, "n_bytes", "n_tokens")


def test_lookup_table_is_bounded_and_contains_most_frequent_pre_token(spark):
    docs = corpus(
        spark, [(doc_id, "x " * 30 + random_text(doc_id, 100)) for doc_id in range(50)]
    )
    words = collect_sorted_tuples(frequent_pre_tokens(docs, entries=10), "word")
    assert len(words) <= 10 and ("x",) in words


def test_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="each word"):
        load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
