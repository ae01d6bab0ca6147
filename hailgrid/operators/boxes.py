"""Point-in-box and box-overlap range joins, implemented as equi-joins on grid buckets."""

from __future__ import annotations

import copy
import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import expr

from hailgrid.functions.expressions import sql_double
from hailgrid.functions.planar import BOX_COLUMNS
from hailgrid.operators.lookup import Lookup, row_bytes

# A box's size class is log2 of its size, rounded up. A long thin box is classed as smaller than its
# length, because it crosses only one or two rows of buckets.
_WIDTH, _HEIGHT = "(xmax - xmin)", "(ymax - ymin)"
_SIZE_CLASS = f"int(ceil(log2(greatest(sqrt({_WIDTH} * {_HEIGHT}), {_WIDTH} / 16, {_HEIGHT} / 16, 1e-7))))"

# A box moves up to a level with four times wider buckets once it is more than 2**3 buckets across.
_CLASSES_PER_LEVEL = 2
_WIDEST_SPAN = 3


def _bucket(level: str, column: str, row: str) -> str:
    """Build the SQL for a packed bucket ID. IDs repeat every 2**29 buckets, but no box spans that many."""
    mask = (1 << 29) - 1
    return f"(shiftleft(bigint({level}), 58) | shiftleft({column} & {mask}, 29) | ({row} & {mask}))"


class BoxIndex:
    """Multi-level grid index for range joins on closed boxes (``xmin, ymin, xmax, ymax`` plus any other columns).

    Each box is replicated to the grid buckets it intersects, and a point is only compared with the boxes in its
    bucket. The bucket width is based on the median box size. Much larger boxes use coarser levels, which limits
    replication to a few hundred rows per box for any size distribution. A point probes one bucket per level in use.

    The boxes are scanned once on construction and once per join, so materialize them if they are costly to compute.
    """

    def __init__(self, boxes: DataFrame):
        self.boxes = boxes
        class_stats = self._size_classes()
        box_count = sum(stats.boxes for stats in class_stats)
        cumulative_counts = zip(
            class_stats, accumulate(stats.boxes for stats in class_stats)
        )
        median_class = next(
            (
                stats.size_class
                for stats, count in cumulative_counts
                if 2 * count >= box_count
            ),
            0,
        )
        # Finer buckets give fewer false positives but more replication, so use them only for small tables.
        self._finest = median_class - (
            2 if box_count <= 5_000 else 1 if box_count <= 50_000 else 0
        )
        self._levels = sorted(
            {self._level_of(stats.size_class) for stats in class_stats}
        ) or [0]
        self.cover_bytes = sum(
            stats.widest_row * self._most_copies(stats) for stats in class_stats
        )
        self.cover = self._copies(self._with_level()).drop("_level")

    def with_cover(self, cover: DataFrame) -> BoxIndex:
        """Return a copy of the index restricted to a subset of its ``cover`` (one row per box and ``_bucket``)."""
        restricted = copy.copy(self)
        restricted.cover = cover
        return restricted

    def join(
        self, points: DataFrame, x: str = "lon", y: str = "lat", how: str = "inner"
    ) -> DataFrame:
        """Join each point to every box that contains it, boundary included, without duplicate pairs.

        ``how="left"`` also keeps unmatched points, and ``how="left_anti"`` returns only unmatched points.
        """
        if how not in ("inner", "left", "left_anti"):
            raise ValueError(f"how must be 'inner', 'left' or 'left_anti', not {how!r}")
        contains_point = expr(
            f"{x} >= xmin AND {x} <= xmax AND {y} >= ymin AND {y} <= ymax"
        )
        if how == "left_anti":
            for bucket in self._buckets_of(x, y):
                points = self._join_cover(
                    points.withColumn("_bucket", expr(bucket)), contains_point, how
                )
            return points
        if how == "left" and len(self._levels) > 1:
            unmatched = self.join(points, x, y, "left_anti")
            return self.join(points, x, y).unionByName(
                unmatched, allowMissingColumns=True
            )
        return self._join_cover(self.point_probes(points, x, y), contains_point, how)

    def overlaps(self, key: str) -> DataFrame:
        """Return each pair of intersecting boxes (``first_id < second_id`` by ``key``) and their intersection."""
        probes = self.box_probes(key).withColumnsRenamed(
            {name: f"_{name}" for name in (key, *BOX_COLUMNS)}
        )
        # To deduplicate, emit a pair only from the bucket containing the lower-left corner of its intersection.
        corner_bucket = self._bucket_at(
            "_level", "greatest(xmin, _xmin)", "greatest(ymin, _ymin)"
        )
        join_condition = expr(f"""
            xmin <= _xmax AND _xmin <= xmax AND ymin <= _ymax AND _ymin <= ymax
            AND (_level > _home OR _{key} < {key}) AND _bucket = {corner_bucket}""")
        return self._join_cover(probes, join_condition).selectExpr(
            f"least({key}, _{key}) AS first_id",
            f"greatest({key}, _{key}) AS second_id",
            "greatest(xmin, _xmin) AS xmin",
            "greatest(ymin, _ymin) AS ymin",
            "least(xmax, _xmax) AS xmax",
            "least(ymax, _ymax) AS ymax",
        )

    def point_probes(
        self, points: DataFrame, x: str = "lon", y: str = "lat"
    ) -> DataFrame:
        """Return one row per point and grid level in use, with its ``_bucket`` join key."""
        buckets = self._buckets_of(x, y)
        bucket = (
            buckets[0] if len(buckets) == 1 else f"explode(array({', '.join(buckets)}))"
        )
        return points.withColumn("_bucket", expr(bucket))

    def box_probes(self, key: str) -> DataFrame:
        """Return one row per box and ``_bucket`` it intersects, at its own level and all coarser levels in use.

        The coarser levels add few rows, because their buckets are wider.
        """
        levels_sql = f"explode(array({', '.join(map(str, self._levels))})) AS _level"
        probes = self._with_level().selectExpr(
            key, *BOX_COLUMNS, "_level AS _home", levels_sql
        )
        return self._copies(probes.filter("_level >= _home"))

    def _join_cover(
        self, probes: DataFrame, condition: Column, how: str = "inner"
    ) -> DataFrame:
        return (
            Lookup(self.cover, ["_bucket"], self.cover_bytes)
            .join(probes, condition, how)
            .drop("_bucket")
        )

    def _buckets_of(self, x: str, y: str) -> list[str]:
        return [self._bucket_at(str(level), x, y) for level in self._levels]

    def _size_classes(self) -> list[Row]:
        """Collect summary statistics for each size class present, in ascending order."""
        class_stats = self.boxes.groupBy(expr(f"{_SIZE_CLASS} AS size_class")).agg(
            expr("count(*) AS boxes"),
            expr(f"sum({_WIDTH} * {_HEIGHT}) AS area"),
            expr(f"sum({_WIDTH} + {_HEIGHT}) AS sides"),
            expr(f"max({row_bytes(self.boxes)}) + 8 AS widest_row"),
        )
        return sorted(class_stats.collect())

    def _most_copies(self, stats: Row) -> float:
        """Return an upper bound on the replicated row count of a size class.

        A box intersects at most ``(w / bucket_width + 2) * (h / bucket_width + 2)`` buckets.
        """
        bucket_width = 2.0 ** (
            self._finest + _CLASSES_PER_LEVEL * self._level_of(stats.size_class)
        )
        return (
            stats.area / bucket_width**2
            + 2 * stats.sides / bucket_width
            + 4 * stats.boxes
        )

    def _level_of(self, size_class: int) -> int:
        return max(
            0,
            math.ceil((size_class - self._finest - _WIDEST_SPAN) / _CLASSES_PER_LEVEL),
        )

    def _with_level(self) -> DataFrame:
        excess = f"{_SIZE_CLASS} - ({self._finest + _WIDEST_SPAN})"
        return self.boxes.selectExpr(
            "*", f"int(greatest(0, ceil(({excess}) / {_CLASSES_PER_LEVEL}))) AS _level"
        )

    def _index(self, level: str, coordinate: str) -> str:
        bucket_width = f"({sql_double(2.0**self._finest)} * shiftleft(1L, {_CLASSES_PER_LEVEL} * {level}))"
        return f"floor({coordinate} / {bucket_width})"

    def _bucket_at(self, level: str, x: str, y: str) -> str:
        return _bucket(level, self._index(level, x), self._index(level, y))

    def _copies(self, boxes: DataFrame) -> DataFrame:
        """Explode each box into one row per ``_bucket`` it intersects at its ``_level``."""
        west, south, east, north = (
            self._index("_level", bound) for bound in BOX_COLUMNS
        )
        return (
            boxes.selectExpr("*", f"explode(sequence({west}, {east})) AS _column")
            .selectExpr("*", f"explode(sequence({south}, {north})) AS _row")
            .selectExpr(
                "* EXCEPT (_column, _row)",
                f"{_bucket('_level', '_column', '_row')} AS _bucket",
            )
        )


def weighted_positions(
    points: DataFrame, columns: Sequence[str] = ("lon", "lat")
) -> DataFrame:
    """Deduplicate positions, keeping the row count as ``weight``, so that repeated positions are tested once."""
    return points.groupBy(*columns).agg(expr("count(*) AS weight"))
