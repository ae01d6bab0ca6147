"""Tests for line-level deduplication."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import lit

from hailgrid.llm import line_dedup, queries
from hailgrid.llm.line_dedup import remove_repeated_chunks
from tests.llm.corpora import BLANK_TEXTS, assert_columns_preserved, corpus, random_text
from tests.support.session import collect_sorted_tuples


def lines(seed, count: int) -> str:
    return "\n".join(random_text(f"{seed} {line}", 4) for line in range(count))


def reference_line_dedup(docs, least_lines: int = 2) -> list[tuple]:
    """Compute ``doc_id, text, n_lines, n_removed_lines, n_removed_chunks`` in one pass using exact chunk matching."""
    seen, rows = set(), []
    for doc_id, text in docs:
        doc_lines, runs = text.split("\n"), []
        for start in range(len(doc_lines) - least_lines + 1):
            chunk = tuple(doc_lines[start : start + least_lines])
            if chunk in seen:
                if not runs or start not in runs[-1]:
                    runs.append(set())
                runs[-1].update(range(start, start + least_lines))
            seen.add(chunk)
        runs = [run for run in runs if any(doc_lines[index].strip() for index in run)]
        removed_indices = set().union(*runs)
        deduped_text = "\n".join(
            line for index, line in enumerate(doc_lines) if index not in removed_indices
        )
        rows.append(
            (doc_id, deduped_text, len(doc_lines), len(removed_indices), len(runs))
        )
    return rows


def deduplicate_texts(spark, texts, **options) -> list[str]:
    result = remove_repeated_chunks(corpus(spark, enumerate(texts)), **options)
    return [text for _, text in collect_sorted_tuples(result, "doc_id", "text")]


def test_sample_matches_reference(spark, sample_dir, sample_docs):
    actual = collect_sorted_tuples(
        queries.texts_without_repeated_lines(spark, sample_dir)
    )
    assert actual == reference_line_dedup(sample_docs)
    assert all(
        n_lines - n_removed == len(text.split("\n"))
        for _, text, n_lines, n_removed, _ in actual
        if text
    )
    assert 0 < sum(n_chunks > 0 for *_, n_chunks in actual) < len(actual) / 4


def test_removes_short_duplicate_passages_at_any_offset(spark, either_join):
    texts, expected = [], []
    for length in range(2, 9):
        for copy_index, offset in enumerate([2, 0, 1, 2, 3, 4]):
            unique_lines = lines(f"around {length} {copy_index}", 4).split("\n")
            texts.append(
                "\n".join(
                    [
                        *unique_lines[:offset],
                        lines(f"passage {length}", length),
                        *unique_lines[offset:],
                    ]
                )
            )
            expected.append("\n".join(unique_lines) if copy_index else texts[-1])
    assert (
        deduplicate_texts(spark, texts)
        == expected
        == [text for _, text, *_ in reference_line_dedup(enumerate(texts))]
    )


def test_removes_partial_copies_of_duplicated_text(spark):
    texts = ["a\nb\nc\nd\ne", "a\nb\nc\nd\ne", "x\nb\nc\ny", "d\ne\na\nb", "z\nc\nx"]
    assert deduplicate_texts(spark, texts) == [texts[0], "", "x\ny", "", texts[4]]


def test_removes_blank_lines_only_within_duplicate_passages(spark):
    texts = ["a\n\n\n\nb", "c\n\n\n\nd", "x\na\n\n\n\nb\ny"]
    assert deduplicate_texts(spark, texts) == [*texts[:2], "x\ny"]


@pytest.mark.parametrize("least_lines", [2, 3, 4])
def test_overlapping_duplicates_match_reference(spark, least_lines):
    rng = random.Random(least_lines)
    line_pool = [*"abcdefghijkl", "", "", "", " "]
    docs = [
        (doc_id, "\n".join(rng.choices(line_pool, k=rng.randint(1, 30))))
        for doc_id in range(200)
    ]
    result = remove_repeated_chunks(corpus(spark, docs), least_lines=least_lines)
    actual = collect_sorted_tuples(
        result, "doc_id", "text", "n_lines", "n_removed_lines", "n_removed_chunks"
    )
    assert actual == reference_line_dedup(docs, least_lines)


@pytest.mark.parametrize("least_lines", [2, 3, 4])
def test_chunking_is_lossless_and_shift_invariant(spark, least_lines):
    prefixes = [lines(shift, shift) for shift in range(1, 8)]
    texts = [prefix + "\n" + lines("passage", 120) for prefix in prefixes] + [
        lines("passage", least_lines - 1)
    ]
    assert deduplicate_texts(spark, texts, least_lines=least_lines) == [
        texts[0],
        *prefixes[1:],
        texts[-1],
    ]


def test_keeps_first_occurrence_of_passage_shared_by_all_documents(spark, either_join):
    passage = lines("passage", 30)
    docs = [
        (doc_id, f"{lines(doc_id, 1 + doc_id % 5)}\n{passage}\n{lines(-doc_id, 3)}")
        for doc_id in range(1, 500)
    ]
    first, *rest = collect_sorted_tuples(
        remove_repeated_chunks(corpus(spark, docs)), "doc_id", "text", "n_removed_lines"
    )
    assert first == (*docs[0], 0)
    assert all(
        n_removed >= 20 and text.endswith(lines(-doc_id, 3))
        for doc_id, text, n_removed in rest
    )


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_fingerprint", lambda chunk: lit(7))
    docs = [(1, lines(1, 9)), (2, lines(2, 9)), (3, lines(1, 9))]
    assert collect_sorted_tuples(
        remove_repeated_chunks(corpus(spark, docs)), "doc_id", "text"
    ) == [*docs[:2], (3, "")]


def test_handles_edge_case_rows(spark):
    unchanged_docs = list(
        enumerate([*BLANK_TEXTS, *BLANK_TEXTS, "one line", "one line"])
    )
    duplicate_docs = [(20, lines(1, 5))] * 2
    same_id_docs = [(21, lines(2, 5)), (21, lines(3, 5))]
    long_text = "\n".join([lines(4, 10)] * 20_000)
    result = remove_repeated_chunks(
        corpus(
            spark,
            [
                *unchanged_docs,
                *duplicate_docs,
                *same_id_docs,
                (None, lines(1, 5)),
                (30, long_text),
            ],
        )
    )
    *actual, (_, deduped_text) = collect_sorted_tuples(result, "doc_id", "text")
    assert actual == [
        (None, ""),
        *unchanged_docs,
        *duplicate_docs,
        *sorted(same_id_docs),
    ]
    assert deduped_text.startswith(lines(4, 10)) and deduped_text.count("\n") < 30
    assert_columns_preserved(result, "n_lines", "n_removed_lines", "n_removed_chunks")
