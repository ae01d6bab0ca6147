"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.session import frame, collect_sorted_tuples

# Column names that collide with the operators' output or internal columns, or that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "_id",
        "_variant",
        "_result",
        "_input_0",
        "_input_3",
        "_salt",
        "count",
        "group",
        "word",
        "data",
        "found",
    ),
    *(
        "removed",
        "repeats",
        "left",
        "section",
        "is_first",
        "Score",
        "n_words",
        "size",
        "secrets",
        "a.b",
        "c `d`",
    ),
)
BLANK_TEXTS = [None, "", " \t\n"]


def random_text(seed, n_words: int, alphabet: str = "abcdefghijklmnopé") -> str:
    """Generate random words separated by single spaces."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def corpus(spark: SparkSession, docs) -> DataFrame:
    """Build a ``doc_id, text`` DataFrame, adding each of ``CONFLICTING_COLUMNS`` with its own name as the value."""
    docs_df = frame(spark, "doc_id long, text string", docs).coalesce(3)
    return docs_df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_columns_preserved(result: DataFrame, *added_cols: str) -> None:
    """Assert that ``result`` has the ``corpus`` columns plus ``added_cols``, with only same-named columns replaced."""
    preserved_cols = [
        name for name in CONFLICTING_COLUMNS if name.lower() not in added_cols
    ]
    assert sorted(result.columns) == sorted(
        ["doc_id", "text", *preserved_cols, *added_cols]
    )
    quoted_cols = ["`" + name.replace("`", "``") + "`" for name in preserved_cols]
    assert set(collect_sorted_tuples(result, *quoted_cols)) == {tuple(preserved_cols)}
