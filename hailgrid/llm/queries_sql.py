"""DuckDB SQL equivalents of two queries in ``hailgrid.llm.queries``."""


def words(pattern: str) -> str:
    """Return a SQL expression that splits a text into a list of words, with A to Z lowercased."""
    lowercased = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    return f"regexp_extract_all({lowercased}, '{pattern}') AS words"


def runs(length: int | str) -> str:
    """Return a SQL expression for all ``length``-grams of ``words``. A shorter, non-empty list yields one n-gram."""
    starts = (
        f"generate_series(1, greatest(len(words) - {length} + 1, least(len(words), 1)))"
    )
    return f"[array_to_string(words[start : start + {length} - 1], ' ') FOR start IN {starts}]"


_SPACED = words(r"[^\x20\x09-\x0D]+")
_BARE = words(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

NEAR_DUPLICATES = f"""
    WITH RECURSIVE shingles AS (
        SELECT DISTINCT doc_id, unnest({runs(3)}) AS run FROM (SELECT *, {_SPACED} FROM documents)),
    sizes AS (SELECT doc_id, count(run) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
    meetings AS (
        SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS common
        FROM shingles a JOIN shingles b USING (run) GROUP BY ALL),
    links AS (
        SELECT a, b FROM meetings JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
        WHERE 100 * common >= 85 * (x.n_shingles + y.n_shingles - common)),
    reached AS (SELECT doc_id, doc_id AS other FROM sizes UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
    SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = component_id AS kept
    FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles"""

BENCHMARK_CONTAMINATION = f"""
    WITH texts AS (SELECT doc_id, {_BARE} FROM documents),
    windows AS (
        SELECT item_id, least(len(words), 13) AS size, unnest({runs(13)}) AS run
        FROM (SELECT *, {_BARE} FROM benchmark)),
    listed AS (SELECT doc_id, size, {runs("size")} AS runs FROM texts, (SELECT DISTINCT size FROM windows)),
    hits AS (
        SELECT doc_id, item_id::VARCHAR AS item_id, unnest(range(start, start + size)) AS place
        FROM (SELECT doc_id, size, generate_subscripts(runs, 1) AS start, unnest(runs) AS run FROM listed)
        JOIN windows USING (size, run))
    SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
           n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words"""
