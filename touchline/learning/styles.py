"""Build scoring profiles per team season and cluster them into styles with k-means."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from touchline.functions.expressions import exprs, comma_separated
from touchline.operators.staging import to_match_sides
from touchline.operators.standings import SEASON_TEAM_KEYS

PROFILE_COLUMNS = ("home_scored", "home_conceded", "away_scored", "away_conceded")
NUM_STYLES = 6
MIN_MATCHES_PER_VENUE = 3

_INIT_SAMPLE_SIZE = 3_000
_INIT_RUNS = 8
_INIT_ITERATIONS = 50

# K-means has converged once no centroid coordinate moves by more than this many goals per match.
_CONVERGENCE_TOLERANCE = 0.02


def build_scoring_profiles(results_df: DataFrame) -> DataFrame:
    """Compute mean goals scored and conceded, home and away, per team season with enough matches at both venues."""
    return (
        to_match_sides(results_df)
        .groupBy(*SEASON_TEAM_KEYS)
        .agg(
            *exprs(
                "avg(goals_scored) FILTER (WHERE is_home) AS home_scored",
                "avg(goals_against) FILTER (WHERE is_home) AS home_conceded",
                "avg(goals_scored) FILTER (WHERE NOT is_home) AS away_scored",
                "avg(goals_against) FILTER (WHERE NOT is_home) AS away_conceded",
                "least(count_if(is_home), count_if(NOT is_home)) AS fewest",
            )
        )
        .filter(f"fewest >= {MIN_MATCHES_PER_VENUE}")
        .drop("fewest")
    )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise squared Euclidean distances between ``left`` (rows) and ``right`` (columns)."""
    return sum((x[:, None] - y) ** 2 for x, y in zip(left.T, right.T, strict=True))


def with_styles(
    profiles_df: DataFrame, seed: int, num_styles: int = NUM_STYLES
) -> DataFrame:
    """Add each profile's k-means cluster as a ``style`` column.

    Each iteration runs one aggregation over all profiles, until the centroids converge. Unlike in
    MLlib, initialization does not depend on how the rows are partitioned, and it handles having
    fewer distinct profiles than clusters.
    """
    hash_order = exprs(f"xxhash64(bigint({seed}), {comma_separated(PROFILE_COLUMNS)})")
    sample = np.array(
        profiles_df.select(*PROFILE_COLUMNS)
        .distinct()
        .orderBy(*hash_order)
        .take(_INIT_SAMPLE_SIZE)
    )
    if not len(sample):
        return profiles_df.selectExpr("*", "0L AS style")
    centroids = _init_centroids(
        sample, min(num_styles, len(sample)), np.random.default_rng(abs(seed))
    )
    while True:
        prev_centroids = centroids
        centroids = centroids.copy()
        for style, *mean, _ in compute_style_centroids(
            _assign_nearest_centroid(profiles_df, prev_centroids)
        ).collect():
            centroids[style] = np.round(mean, 6)
        if abs(centroids - prev_centroids).max() <= _CONVERGENCE_TOLERANCE:
            return _assign_nearest_centroid(profiles_df, centroids)


def _assign_nearest_centroid(
    profiles_df: DataFrame, centroids: np.ndarray
) -> DataFrame:
    def squared_distance_sql(centroid: list[float]) -> str:
        return " + ".join(
            f"pow({name} - {value!r}D, 2)"
            for name, value in zip(PROFILE_COLUMNS, centroid, strict=True)
        )

    distances_df = profiles_df.selectExpr(
        "*",
        f"array({comma_separated(map(squared_distance_sql, centroids.tolist()))}) AS distances",
    )
    return distances_df.selectExpr(
        *profiles_df.columns,
        "array_position(distances, array_min(distances)) - 1 AS style",
    )


def _init_centroids(
    sample: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the lowest-inertia centroids from several k-means++ runs on a small sample of distinct profiles."""

    def run_kmeans() -> np.ndarray:
        centroids = rng.choice(sample, 1)
        while len(centroids) < num_clusters:
            min_sq_distances = squared_distances(centroids, sample).min(axis=0)
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(sample, p=min_sq_distances / min_sq_distances.sum()),
                ]
            )
        for _ in range(_INIT_ITERATIONS):
            labels = squared_distances(centroids, sample).argmin(axis=0)
            for style in np.unique(labels):
                centroids[style] = sample[labels == style].mean(axis=0)
        return centroids

    runs = [run_kmeans() for _ in range(_INIT_RUNS)]
    return min(
        runs,
        key=lambda centroids: squared_distances(centroids, sample).min(axis=0).sum(),
    )


def compute_style_centroids(clustered_df: DataFrame) -> DataFrame:
    """Compute the centroid and cluster size of each style."""
    mean_exprs = (f"avg({name}) AS {name}" for name in PROFILE_COLUMNS)
    return clustered_df.groupBy("style").agg(
        *exprs(*mean_exprs, "count(*) AS team_seasons")
    )
