"""Look at physical plans."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import DataFrame


def get_physical_plan(rows: DataFrame) -> str:
    """The physical plan as text."""
    with contextlib.redirect_stdout(io.StringIO()) as text:
        rows.explain()
    return text.getvalue()
