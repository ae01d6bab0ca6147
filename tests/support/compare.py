"""Helpers for computing brute-force reference results with DuckDB and NumPy and comparing them with Spark output."""

from __future__ import annotations

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hailgrid.sources.tables import SCHEMAS
from hailgrid.sources.tables_sql import POINTS_CTE, shapes


def run_duckdb_query(data_dir: str, sql: str, **table_overrides: pa.Table) -> pa.Table:
    """Run SQL against the Parquet tables in ``data_dir``, optionally overriding some with in-memory tables."""
    with duckdb.connect(config={"memory_limit": "8GB"}) as connection:
        for name in SCHEMAS.keys() - table_overrides.keys():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        for name, table in table_overrides.items():
            connection.register(name, table)
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and allowing floating-point tolerance."""
    actual = actual if isinstance(actual, pa.Table) else actual.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-7, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                (a, b) for a, b in row_pairs if a[name] != b[name]
            )
            raise AssertionError(f"{name}: {actual_row} != {expected_row}")


def query_to_numpy(data_dir: str, sql: str) -> np.ndarray:
    """Run SQL against ``data_dir`` and return the numeric result as an array of shape ``(rows, columns)``."""
    return np.column_stack(
        [column.to_numpy() for column in run_duckdb_query(data_dir, sql).columns]
    )


def load_study_points(
    data_dir: str, columns: str = "x, y", where: str = "true"
) -> np.ndarray:
    """Load the parseable rows of the point table, ordered by ``point_id``."""
    return query_to_numpy(
        data_dir,
        f"WITH {POINTS_CTE} SELECT {columns} FROM points WHERE {where} ORDER BY point_id",
    )


def load_landmark_centroids(data_dir: str) -> np.ndarray:
    """Load the ID and projected centroid of each valid landmark."""
    return query_to_numpy(
        data_dir,
        f"WITH {shapes('landmarks')} SELECT id, cx, cy FROM centres ORDER BY id",
    )


def pairwise_distances(points_a: np.ndarray, points_b: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix between two arrays of points."""
    dx = points_a[:, :1] - points_b[:, 0]
    dy = points_a[:, 1:] - points_b[:, 1]
    return np.sqrt(dx * dx + dy * dy)
