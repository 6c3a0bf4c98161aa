"""Elo ratings per competition, carried over between seasons."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.functions.expressions import exprs, literal_table
from touchline.operators.skew import SplitWindow, attach, row_number, split_by_key_count
from touchline.ratings.pools import build_bidirectional_edges, connected_components
from touchline.sources.partitions import repartition_by_key
from touchline.sources.scratch import stage, stage_with_metrics
from touchline.sources.warehouse import cluster_by_range

INITIAL_RATING = 1500.0
HOME_ADVANTAGE = 60.0
K_FACTOR = 20.0

_RATINGS_SCHEMA = "competition_id BIGINT, team_id BIGINT, matches_played BIGINT, rating DOUBLE, peak_rating DOUBLE"


def compute_elo_ratings(
    results: DataFrame, matches_per_task: int = 1_000_000
) -> DataFrame:
    """Compute each team's final and peak Elo rating per competition.

    Each update depends on both teams' earlier matches, so work is parallelized across competitions.
    Competitions that exceed ``matches_per_task`` are split by :func:`_compute_ratings_in_chunks`.
    """
    matches = results.selectExpr(
        "competition_id",
        "match_date",
        "match_id",
        "home_team_id",
        "away_team_id",
        "(signum(home_team_score - away_team_score) + 1) / 2 AS home_share",
    )
    regular, oversized = split_by_key_count(
        matches, ["competition_id"], matches_per_task
    )
    initial_rating_exprs = (
        f"{INITIAL_RATING}D AS {side}_start" for side in ("home", "away")
    )
    ratings = _compute_pool_ratings(
        regular.selectExpr("*", "competition_id AS pool", *initial_rating_exprs)
    )
    return (
        ratings
        if oversized is None
        else ratings.union(_compute_ratings_in_chunks(oversized, matches_per_task))
    )


def _compute_ratings_in_chunks(matches: DataFrame, matches_per_task: int) -> DataFrame:
    """Rate disconnected team pools in parallel, processing each in chronological chunks of bounded size."""
    home_node, away_node = (
        f"concat_ws('/', competition_id, {side}_team_id)" for side in ("home", "away")
    )
    pools = connected_components(
        build_bidirectional_edges(matches, home_node, away_node)
    ).selectExpr("node", "component AS pool")
    with_pool = attach(
        matches.selectExpr("*", f"{home_node} AS node"), pools, ["node"]
    ).drop("node")
    numbered = SplitWindow.over_time(["pool"], "match_date", "match_id").apply(
        with_pool, number=row_number()
    )
    with_chunk_id = numbered.selectExpr(
        "*", f"(number - 1) DIV {matches_per_task} AS stretch"
    )
    chunks, metrics = stage_with_metrics(
        cluster_by_range(with_chunk_id, ["stretch", "match_id"]), "max(stretch) AS last"
    )

    ratings = literal_table(matches.sparkSession, [], _RATINGS_SCHEMA)
    for chunk_id in range(metrics["last"] + 1):
        chunk = chunks.filter(f"stretch = {chunk_id}")
        for side in ("home", "away"):
            prior_ratings = ratings.selectExpr(
                "competition_id",
                f"team_id AS {side}_team_id",
                f"rating AS {side}_start",
            )
            chunk = attach(chunk, prior_ratings, ["competition_id", f"{side}_team_id"])
        chunk_ratings = _compute_pool_ratings(
            chunk.fillna(INITIAL_RATING, ["home_start", "away_start"])
        )
        combined = (
            ratings.selectExpr("*", "false AS is_latest")
            .union(chunk_ratings.selectExpr("*", "true"))
            .groupBy("competition_id", "team_id")
            .agg(
                *exprs(
                    "sum(matches_played) AS matches_played",
                    "max_by(rating, is_latest) AS rating",
                    "max(peak_rating) AS peak_rating",
                )
            )
        )
        ratings = stage(combined)
    return ratings


def _compute_pool_ratings(matches: DataFrame) -> DataFrame:
    return (
        repartition_by_key(matches, "pool")
        .groupBy("pool")
        .applyInArrow(_apply_elo_updates, _RATINGS_SCHEMA)
    )


def _apply_elo_updates(matches: pa.Table) -> pa.Table:
    sorted_matches = matches.sort_by(
        [("match_date", "ascending"), ("match_id", "ascending")]
    )
    column_names = (
        "home_team_id",
        "away_team_id",
        "home_start",
        "away_start",
        "home_share",
    )
    columns = [sorted_matches[name].to_numpy().tolist() for name in column_names]
    ratings = {}
    peak_ratings = {}
    match_counts = Counter()
    for home, away, home_start, away_start, home_outcome in zip(*columns, strict=True):
        home_rating = ratings.get(home, home_start)
        away_rating = ratings.get(away, away_start)
        delta = K_FACTOR * (
            home_outcome
            - 1 / (1 + 10 ** ((away_rating - home_rating - HOME_ADVANTAGE) / 400))
        )
        for team, new_rating in (
            (home, home_rating + delta),
            (away, away_rating - delta),
        ):
            ratings[team] = new_rating
            peak_ratings[team] = max(new_rating, peak_ratings.get(team, new_rating))
            match_counts[team] += 1
    return pa.table(
        {
            "competition_id": pa.repeat(matches["competition_id"][0], len(ratings)),
            "team_id": list(ratings),
            "matches_played": list(match_counts.values()),
            "rating": list(ratings.values()),
            "peak_rating": list(peak_ratings.values()),
        }
    )
