"""Spatial statistics as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr, sqrt, try_divide, when

from hailgrid.functions.expressions import ColumnOrName, column, sql_double

# Critical z-score for a two-sided test at the 5% significance level.
SIGNIFICANT_SCORE = 1.96

Number = ColumnOrName | float


def gi_star_score(
    block_sum: Number,
    mean: Number,
    stddev: Number,
    n_cells: Number,
    n_block_cells: Number,
) -> Column:
    """Compute the Getis-Ord Gi* z-score with binary weights (Ord and Getis, 1995); null where it is undefined.

    ``block_sum`` is the sum over a neighbourhood of ``n_block_cells`` cells, in a grid of ``n_cells`` cells whose
    values have the given mean and population standard deviation.
    """
    n = column(n_cells).cast("double")
    w = column(n_block_cells).cast("double")
    std_error = when(n > w, column(stddev) * sqrt((n * w - w * w) / (n - 1)))
    return try_divide(column(block_sum) - w * column(mean), std_error)


def two_sided_p_value(score_col: str) -> Column:
    """Compute the two-sided p-value of the z-score in ``score_col``.

    Spark has no error function, so this approximates it using the trapezoidal rule with a pole correction
    (Chiarella and Reichel, 1968), which is accurate to about 14 significant digits far into the tail.
    """
    x = f"(abs({score_col}) / sqrt(2D))"
    quadrature_sum = " + ".join(
        f"{sql_double(2 * math.exp(-k * k / 4))} / ({sql_double(k * k / 4)} + {x} * {x})"
        for k in range(1, 13)
    )
    integral = (
        f"{x} * exp(-{x} * {x}) / (2 * pi()) * (1 / ({x} * {x}) + {quadrature_sum})"
    )
    pole_correction = f"if({x} < 2 * pi(), 2 / expm1(4 * pi() * {x}), 0)"
    taylor_series = f"1 - 2 / sqrt(pi()) * ({x} - pow({x}, 3) / 3 + pow({x}, 5) / 10)"
    return expr(f"if({x} < 0.01D, {taylor_series}, {integral} - {pole_correction})")


def ripley_k(pairs: Number, area: Number, centres: Number, points: Number) -> Column:
    """Compute Ripley's cross K without edge correction: pairs in range per centre, divided by point density."""
    return try_divide(
        column(pairs) * column(area), column(centres).cast("double") * column(points)
    )


def ripley_l(k: Number) -> Column:
    """Convert Ripley's K to L. Under complete spatial randomness, L equals the radius at which K was evaluated."""
    return sqrt(column(k) / math.pi)


def colocation_status(observed_l: Number, radius: Number) -> Column:
    """Return ``Co-located`` if L exceeds the radius, otherwise ``Dispersed``."""
    return when(column(observed_l) > column(radius), "Co-located").otherwise(
        "Dispersed"
    )
