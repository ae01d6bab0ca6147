"""Tests for invariants shared by the built-in corpus queries, and for the pipeline. The texts are synthetic."""

from __future__ import annotations

import inspect
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, length

import corpus_pipeline
from hailgrid.llm import queries, queries_sql
from hailgrid.llm.documents import load
from hailgrid.workspace import materialize
from tests.llm import brute_force
from tests.llm.corpora import BLANK_TEXTS, corpus, random_text
from tests.support.compare import assert_same_rows, run_duckdb_query
from tests.support.plans import get_physical_plan
from tests.support.session import frame, collect_concurrently, collect_sorted_tuples

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}
QUERIES = [
    query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
]


def write_tables(spark, folder, **rows) -> str:
    for name, schema in SCHEMAS.items():
        frame(spark, schema, rows.get(name, [])).coalesce(1).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


@pytest.mark.parametrize(
    "documents", [[], [(None,) * 5] * 2], ids=["no rows", "only nulls"]
)
def test_queries_preserve_row_count_on_empty_or_null_input(spark, tmp_path, documents):
    data_dir = write_tables(spark, tmp_path, documents=documents)
    futures = collect_concurrently(
        spark,
        {
            query: partial(query, spark, data_dir)
            for query in (corpus_pipeline.run, *QUERIES)
        },
    )
    assert [future.result().num_rows for future in futures.values()] == [0] + [
        len(documents)
    ] * 10


@pytest.mark.parametrize(
    "query",
    [
        queries.texts_without_repeated_lines,
        queries.secret_findings,
        queries.quality_verdicts,
    ],
)
def test_native_queries_avoid_python_udfs_and_text_shuffles(spark, tmp_path, query):
    plan = get_physical_plan(
        query(
            spark,
            write_tables(
                spark, tmp_path, documents=[(1, "a\nb", None, None, None)] * 2
            ),
        )
    )
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Exchange hash")
    )


@pytest.mark.parametrize(
    "query", [queries.near_duplicates, queries.benchmark_contamination]
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    tables = {name: pq.read_table(f"{sample_dir}/{name}.parquet") for name in SCHEMAS}
    assert_same_rows(
        query(spark, sample_dir),
        run_duckdb_query(
            sample_dir, getattr(queries_sql, query.__name__.upper()), **tables
        ),
    )


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path, tokenizer):
    def make_text(seed: int, n_words: int = 80) -> str:
        return random_text(seed, n_words, "abcdefgh")

    passage = "\n".join(make_text(seed, 5) for seed in range(100, 140))
    clean_docs = [
        (
            doc_id,
            make_text(doc_id) if doc_id % 2 else random_text(doc_id, 80, "stuvwxyz"),
        )
        for doc_id in range(20)
    ]
    dirty_docs = [
        *zip((21, 23, 25, 27), [*BLANK_TEXTS, "1 2 3"]),
        *[(31, passage), (33, passage), (35, f"{make_text(35)}\n{passage}")],
        *[
            (41, make_text(41)),
            (41, make_text(41)),
            (43, make_text(41) + " abc"),
            (None, make_text(45)),
        ],
        (51, f"{make_text(51)} {make_text(500, 20)}"),
    ]
    lang = expr("CASE doc_id % 2 WHEN 0 THEN 'even' WHEN 1 THEN 'odd' END")
    docs = corpus(spark, clean_docs + dirty_docs).withColumns(
        {"lang": lang, "n_chars": length("text").cast("long")}
    )
    data_dir = write_tables(spark, tmp_path, benchmark=[(1, make_text(500, 20))])
    expected_dtypes = docs.dtypes
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_input, docs = docs, materialize(stage(spark, docs, data_dir))
        dropped_ids.append(
            [
                doc_id
                for (doc_id,) in collect_sorted_tuples(
                    stage_input.select("doc_id").exceptAll(docs.select("doc_id"))
                )
            ]
        )
        assert (
            docs.dtypes == expected_dtypes
            and docs.filter("n_chars != length(text) OR Score != 'Score'").isEmpty()
        )
    assert dropped_ids == [[21, 23, 25, 27], [33], [41, 43], [51]]

    remaining_docs = collect_sorted_tuples(docs, "doc_id", "text")
    assert (
        set(clean_docs) < set(remaining_docs)
        and dict(remaining_docs)[35].count("\n") < 10
    )
    expected_tokens = [
        (doc_id, *brute_force.tokens(tokenizer, text))
        for doc_id, text in remaining_docs
    ]
    assert collect_sorted_tuples(corpus_pipeline.tokenize(spark, docs, data_dir)) == [
        (doc_id, len(ids), ids, decoded) for doc_id, ids, _, decoded in expected_tokens
    ]


def test_pipeline_retains_most_sample_documents(spark, sample_dir):
    result = corpus_pipeline.run(spark, sample_dir)
    input_count = load(spark, sample_dir).count()
    assert (
        0.85 * input_count
        < result.count()
        == result.select("decoded").distinct().count()
        < input_count
    )
