"""Season forecasts from Monte Carlo simulation of the remaining fixtures."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.forecast.draws import DRAWS_VERSION
from touchline.forecast.importance import count_outcomes
from touchline.forecast.inputs import validate_seasons, build_season_entries
from touchline.forecast.places import IDLE_TEAMS_THRESHOLD, count_finishing_positions
from touchline.forecast.scenarios import MAX_PARTITION_LOAD, FinalTables
from touchline.functions.expressions import exprs
from touchline.operators.predictions import FIXTURE_RATE_COLUMNS
from touchline.operators.skew import attach
from touchline.operators.standings import SEASON_TEAM_KEYS, TABLE_CRITERIA
from touchline.sources.scratch import materialize, materialize_lookup

DEFAULT_SCENARIOS = 10_000
DEFAULT_SEED = 42

_SEASON_AGGREGATES = {
    "leader_points": "max(total_points)",
    "idle": f"IF(count_if(remaining = 0) > {IDLE_TEAMS_THRESHOLD}, count_if(remaining = 0), 0)",
    "digest": "sum(digest)",
}


class SeasonForecast:
    """Simulate every season whose standings and rated fixtures pass validation.

    The constructor reads both inputs once. ``checks`` reports which seasons were rejected and why; they
    are excluded from all results and do not block the other seasons.
    """

    def __init__(
        self,
        standings: DataFrame,
        fixtures: DataFrame,
        scenarios: int = DEFAULT_SCENARIOS,
        seed: int = DEFAULT_SEED,
        *,
        require_fixtures: bool = True,
        part_load: int = MAX_PARTITION_LOAD,
    ):
        if scenarios < 1:
            raise ValueError("A forecast needs at least one scenario")
        self._scenarios = scenarios
        self._seed = seed
        self._part_load = part_load

        self._fixtures = materialize(fixtures.select(*FIXTURE_RATE_COLUMNS))
        entries = materialize(
            build_season_entries(standings, self._fixtures, TABLE_CRITERIA)
        )
        self._teams = entries.select(
            *SEASON_TEAM_KEYS, *TABLE_CRITERIA, "remaining", "top_rate"
        )
        seasons = materialize_lookup(
            validate_seasons(entries, require_fixtures, **_SEASON_AGGREGATES)
        )
        self.checks = seasons.drop(*_SEASON_AGGREGATES)
        fingerprint = (
            f"xxhash64(digest, '{scenarios} {seed} {DRAWS_VERSION}') AS fingerprint"
        )
        self._seasons = seasons.filter("accepted").selectExpr("*", fingerprint)

    def final_tables(self) -> DataFrame:
        """Return every team's final totals in every scenario."""
        return self._played_out(self._teams_of(self._seasons)).rows()

    def champions(self) -> DataFrame:
        """Return the top row of each final table."""
        return self._title_race(self._seasons).champions()

    def title_probabilities(self) -> DataFrame:
        """Return each team's title count and probability, including teams with no titles."""
        return self.title_counts().drop("fingerprint", "reused")

    def title_counts(self, previous: DataFrame | None = None) -> DataFrame:
        """Return :meth:`title_probabilities` with each season's ``fingerprint`` and a ``reused`` flag.

        The fingerprint covers every input to the counts: the season's totals and rated fixtures, the seed and
        the number of scenarios. A season with the same fingerprint in the ``previous`` result is not resampled,
        provided that its rows there are still complete.
        """
        seasons = self._seasons
        counts = self._teams_of(seasons, "fingerprint").selectExpr(
            *SEASON_TEAM_KEYS, "0L AS titles", "false AS reused", "fingerprint"
        )
        if previous is not None:
            previous_seasons = previous.groupBy("season_id", "fingerprint").agg(
                *exprs(
                    "count(*) AS teams",
                    f"sum(championship_count) = {self._scenarios} AS adds_up",
                )
            )
            matched = attach(
                previous_seasons.filter("adds_up"),
                seasons,
                ["season_id", "fingerprint", "teams"],
                "semi",
            )
            unchanged = materialize_lookup(matched.select("season_id"))
            reused = attach(previous, unchanged, ["season_id"], "semi")
            counts = counts.union(
                reused.selectExpr(
                    *SEASON_TEAM_KEYS, "championship_count", "true", "NULL"
                )
            )
            seasons = attach(seasons, unchanged, ["season_id"], "anti")
        counts = counts.union(
            self._titles_won(seasons).selectExpr("*", "false", "NULL")
        )
        return counts.groupBy(*SEASON_TEAM_KEYS).agg(
            *exprs(
                f"{self._scenarios}L AS simulation_count",
                "sum(titles) AS championship_count",
                f"sum(titles) / {self._scenarios} AS title_probability",
                "max(reused) AS reused",
                "max(fingerprint) AS fingerprint",
            )
        )

    def finishing_places(self) -> DataFrame:
        """Return each team's top-four and bottom-three probabilities and its mean finishing position."""
        teams = self._teams_of(self._seasons, "idle")
        is_idle = "idle > 0 AND remaining = 0"
        tables = self._played_out(teams.filter(f"NOT ({is_idle})"), split_if="idle > 0")
        return count_finishing_positions(
            tables, teams.filter(is_idle), self._scenarios
        ).selectExpr(
            *SEASON_TEAM_KEYS,
            f"top / {self._scenarios} AS top_four_probability",
            f"bottom / {self._scenarios} AS bottom_three_probability",
            f"places / {self._scenarios} AS mean_position",
        )

    def winning_points(self) -> DataFrame:
        """Return quantiles of the champion's points and the probability of a tie on points, per season."""
        histogram = (
            self._title_race(self._seasons)
            .top_points()
            .filter("total_points IS NOT NULL")
            .groupBy("season_id", *exprs("total_points AS points"))
            .agg(*exprs("count(*) AS reached", "count_if(shared) AS shared"))
            .selectExpr(
                "*",
                "sum(reached) OVER (PARTITION BY season_id ORDER BY points) AS at_most",
            )
        )
        quantiles = (
            f"min(points) FILTER (WHERE 100 * at_most >= {percentile * self._scenarios}) AS points_p{percentile}"
            for percentile in (10, 50, 90)
        )
        stats = histogram.groupBy("season_id").agg(
            *exprs(
                *quantiles, f"sum(shared) / {self._scenarios} AS tiebreak_probability"
            )
        )
        return self._seasons.select("season_id", "fixtures", "leader_points").join(
            stats, "season_id", "left"
        )

    def fixture_importance(self) -> DataFrame:
        """Count how often each outcome occurs for each fixture side, and how often that team also wins the title."""
        fixtures = attach(self._fixtures, self._seasons, ["season_id"], "semi")
        return count_outcomes(fixtures, self.champions(), self._scenarios, self._seed)

    def _teams_of(self, seasons: DataFrame, *season_columns: str) -> DataFrame:
        return attach(
            self._teams,
            seasons.select("season_id", *season_columns),
            ["season_id"],
            "inner",
        )

    def _played_out(self, teams: DataFrame, split_if: str = "false") -> FinalTables:
        return FinalTables(
            teams,
            self._fixtures,
            self._scenarios,
            self._seed,
            self._part_load,
            split_if,
        )

    def _contenders(self, seasons: DataFrame) -> DataFrame:
        """Return the teams that can still reach the leader's points. No other team can finish top or tie on points."""
        teams = self._teams_of(seasons, "leader_points")
        contenders = teams.filter(
            "leader_points IS NULL OR total_points >= leader_points - 3 * remaining"
        )
        return contenders.drop("leader_points")

    def _title_race(self, seasons: DataFrame) -> FinalTables:
        return self._played_out(self._contenders(seasons))

    def _titles_won(self, seasons: DataFrame) -> DataFrame:
        """Return partial ``titles`` counts to sum per team. A sole contender always wins, so it is not simulated."""
        contenders = materialize(self._contenders(seasons))
        contender_counts = contenders.groupBy("season_id").agg(
            *exprs("count(*) AS teams", "max(team_id) AS team_id")
        )
        clinched = materialize_lookup(
            contender_counts.filter("teams = 1").select(*SEASON_TEAM_KEYS)
        )
        champions = self._played_out(
            attach(contenders, clinched, ["season_id"], "anti")
        ).champions()
        sampled = champions.selectExpr(*SEASON_TEAM_KEYS, "1L AS titles")
        return sampled.union(
            clinched.selectExpr(*SEASON_TEAM_KEYS, f"{self._scenarios}L")
        )


def build_title_leaderboard(titles: DataFrame) -> DataFrame:
    """Sort each season's teams by descending title probability."""
    return titles.orderBy(
        ["season_id", "title_probability", "team_id"], ascending=[True, False, True]
    )
