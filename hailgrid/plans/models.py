"""Spatial and temporal models of pickup demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from hailgrid import city
from hailgrid.operators import demand, hotspots, mixtures
from hailgrid.operators.grid import count_by_cell, fill_empty_cells, points_on_grid
from hailgrid.plans.layers import landmark_centres
from hailgrid.sources import tables
from hailgrid.workspace import materialize, create_small_df

# Train on the first weeks of the study period and hold out the last two for prediction.
TRAINING_WEEKS = 11
MODELLED_KINDS = ("airport", "museum", "college", "hospital")

_DAILY_GRID = city.LOCATIONS.over(city.DAY_OF_PERIOD)
_METRE_COLUMN_NAMES = {"x": "x_m", "y": "y_m"}


def _load_study_area_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        tables.load_study_points(spark, data_dir)
        .filter(city.STUDY_AREA.holds("lon", "lat"))
        .select("x", "y")
    )


def _pickup_date_sql(day_col: str) -> str:
    return f"date_add(DATE '{city.PERIOD_START}', {day_col}) AS pickup_date"


def pickup_cluster_centres(
    spark: SparkSession, data_dir: str, centres: int = 20
) -> DataFrame:
    """Cluster the study area's pickups with k-means and return the cluster centres."""
    clusters = mixtures.k_means(_load_study_area_points(spark, data_dir), centres)
    return clusters.withColumnsRenamed(_METRE_COLUMN_NAMES | {"points": "pickups"})


def pickup_density_model(
    spark: SparkSession, data_dir: str, components: int = 8
) -> DataFrame:
    """Fit a Gaussian mixture to pickup locations, with a minimum standard deviation of 100 m per component."""
    mixture = mixtures.gaussian_mixture(
        _load_study_area_points(spark, data_dir), components, least_sd=100.0
    )
    return mixture.withColumnsRenamed(_METRE_COLUMN_NAMES)


def cell_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last two weeks' daily pickups for each location with a pickup in the training period."""
    series = hotspots.time_series(
        count_by_cell(tables.load_timestamped_pickups(spark, data_dir), _DAILY_GRID),
        _DAILY_GRID,
    )
    active_series = series.filter(
        f"array_max(slice(series, 1, {7 * TRAINING_WEEKS})) > 0"
    )
    return demand.forecast(active_series, TRAINING_WEEKS).selectExpr(
        "x", "y", _pickup_date_sql("z"), "actual", "predicted"
    )


def next_day_hot_spot_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted Gi* hot-spot probability and actual label per location and day for the last two weeks."""
    cube = fill_empty_cells(
        count_by_cell(tables.load_timestamped_pickups(spark, data_dir), _DAILY_GRID),
        _DAILY_GRID,
    )
    daily_counts = materialize(cube.withColumnRenamed("z", "day"))
    scores = hotspots.gi_star(daily_counts, city.LOCATIONS, by=["day"]).withColumn(
        "is_hot", hotspots.is_hot()
    )
    predictions = demand.hot_spot_probabilities(scores, 7 * TRAINING_WEEKS)
    return predictions.selectExpr(
        "x", "y", _pickup_date_sql("day"), "is_hot", "probability"
    )


def landmark_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Poisson rate ratios for pickups in locations containing an airport, museum, college or hospital."""
    centroids = landmark_centres(spark, data_dir).selectExpr(
        "kind", "centre_lon AS lon", "centre_lat AS lat"
    )
    indicators = (
        points_on_grid(centroids, city.LOCATIONS)
        .groupBy("x", "y")
        .agg(
            *(
                expr(f"max(int(lower(trim(kind)) = '{kind}')) AS {kind}")
                for kind in MODELLED_KINDS
            )
        )
    )
    counts = fill_empty_cells(
        count_by_cell(tables.load_study_points(spark, data_dir), city.LOCATIONS),
        city.LOCATIONS,
    )
    terms = demand.fit_poisson_rates(
        counts.join(indicators, ["x", "y"], "left").fillna(0), MODELLED_KINDS
    )
    rows = [(term, *stats) for term, stats in terms.items()]
    return create_small_df(
        spark, rows, "term string, locations bigint, rate_ratio double"
    )
