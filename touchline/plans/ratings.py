"""Team rating jobs."""

import logging

from pyspark.sql import DataFrame, SparkSession

from touchline.plans import inputs
from touchline.ratings import elo, network, pools, strengths
from touchline.ratings.solver import Solution

log = logging.getLogger(__name__)


def _log_and_get_nodes(name: str, solution: Solution) -> DataFrame:
    log.info(
        "%s converged in %d steps; the error is at most %.2g",
        name,
        solution.steps,
        solution.error,
    )
    return solution.nodes


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Elo ratings match by match, carrying ratings over between the seasons of each league."""
    return elo.compute_elo_ratings(inputs.read_league_results(spark, data_dir))


def attack_defence_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit opponent-adjusted attack and defence strengths per team and season."""
    return _log_and_get_nodes(
        "The strengths",
        strengths.fit_attack_defence_strengths(
            inputs.read_match_results(spark, data_dir)
        ),
    )


def cross_league_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Colley ratings on a common scale, with leagues linked by promotions and friendlies."""
    return _log_and_get_nodes(
        "The ratings",
        network.compute_colley_ratings(inputs.read_match_results(spark, data_dir)),
    )


def result_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams by PageRank over the graph of match results."""
    return _log_and_get_nodes(
        "Prestige", network.compute_pagerank(inputs.read_match_results(spark, data_dir))
    )


def connected_team_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components (pools) of the match graph, within which ratings are comparable."""
    return pools.find_team_pools(inputs.read_match_results(spark, data_dir))
