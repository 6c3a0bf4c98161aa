import itertools
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.builders import make_four_team_season, create_input_df, make_match
from tests.support import assert_same_rows, get_final_plan, keyed, to_records, values
from touchline.forecast import importance, merit, points, scenarios
from touchline.forecast.draws import build_alias_tables
from touchline.forecast.elimination import ComponentSolver, compute_elimination_proofs
from touchline.forecast.inputs import check_probability_mass
from touchline.forecast.places import counted_endings
from touchline.forecast.season import SeasonForecast
from touchline.functions.expressions import exprs, literal_table
from touchline.operators.groups import map_groups
from touchline.operators.validation import validated_matches
from touchline.plans import backtests

SCENARIOS, SEED = 123, 5
STANDINGS_SCHEMA = "season_id BIGINT, team_id BIGINT, total_points BIGINT, goal_difference BIGINT, goals_scored BIGINT"
FIXTURES_SCHEMA = """fixture_id BIGINT, season_id BIGINT, home_team_id BIGINT, away_team_id BIGINT,
                     lambda_home DOUBLE, lambda_away DOUBLE"""

STANDINGS = [
    # A close race with a leader that has no fixtures left, a null team id and teams with null totals.
    *[
        (1, 1, 10, 2, 9),
        (1, 2, 9, 2, 9),
        (1, 3, 12, 0, 5),
        (1, None, 12, 0, 5),
        (1, 4, 1, -9, 1),
    ],
    *[(1, 5, None, None, None), (1, 6, 9, None, 20), (1, 7, 0, -3, 0)],
    # Points are null for every team.
    *[(2, 1, None, 1, 1), (2, 2, None, 0, 4)],
    # Totals too large to be packed into one integer.
    *[(3, 1, 3, 2**40, 2**41), (3, 2, 3, -(2**40), 0), (3, 3, 3, 2**40, 2**41)],
    # Ordinary totals, often tied on points, goal difference and goals scored.
    *[(4, team, 3, 0, 2) for team in (None, -7, 1, 2, 3)],
    # Most teams have no fixtures left; the few that do can finish at the top, in the middle and at the bottom.
    *[(5, team, team // 5, team % 3, 4) for team in range(42)],
    # One more goal overflows a 64-bit integer.
    *[(6, 1, 0, 2**63 - 1, 2**63 - 1), (6, 2, 0, -(2**63), 0)],
]
FIXTURES = [
    *[
        (1, 1, 1, 2, 1.4, 1.1),
        (2, 1, 2, 4, 2.0, 0.0),
        (3, 1, 5, 1, 1.0, 1.0),
        (4, 1, 6, 6, 1.0, 1.0),
    ],
    *[(5, 1, 4, 7, 1.0, 1.0), (None, 1, 7, 2, 60.0, 58.0), (6, 2, 1, 2, 1.0, 1.0)],
    *[(7, 3, 1, 2, 1.0, 1.0), (8, 3, 3, 2, 1.0, 1.0), (9, 3, 3, 1, 300.0, 301.0)],
    *[(10, 4, 1, 2, 0.2, 0.2), (11, 4, -7, 2, 0.1, 0.3)],
    *[
        (12, 5, 1, 36, 1.0, 1.0),
        (13, 5, 2, 30, 1.0, 2.0),
        (14, 5, 30, 39, 9.0, 9.0),
        (15, 6, 1, 2, 0.7, 0.7),
    ],
]
SEASONS = range(1, 7)


@pytest.fixture(scope="module")
def inputs(spark):
    return literal_table(spark, STANDINGS, STANDINGS_SCHEMA), literal_table(
        spark, FIXTURES, FIXTURES_SCHEMA
    )


@pytest.fixture(
    scope="module",
    params=[1000, 12, 1],
    ids=["one part", "several parts", "a part each"],
)
def forecast(inputs, request):
    return SeasonForecast(*inputs, SCENARIOS, SEED, part_load=request.param)


@pytest.fixture(scope="module")
def scores(inputs):
    return to_records(scenarios.sample_scenario_scores(inputs[1], SCENARIOS, SEED))


def iter_score_sides(score):
    yield True, score["home_team_id"], score["home_goals"], score["away_goals"]
    yield False, score["away_team_id"], score["away_goals"], score["home_goals"]


def in_64_bits(total, gain):
    return (
        total + gain if total is not None and -(2**63) <= total + gain < 2**63 else None
    )


@pytest.fixture(scope="module")
def final_tables(scores):
    """Compute each scenario's reference table match by match, as (team, *totals) rows in rank order."""
    totals = {
        (season, scenario): {
            team: list(initial_totals)
            for s, team, *initial_totals in STANDINGS
            if s == season
        }
        for season in SEASONS
        for scenario in range(SCENARIOS)
    }
    for score in scores:
        table = totals[score["season_id"], score["scenario_id"]]
        for _, team, scored, conceded in iter_score_sides(score):
            deltas = (
                3 * (scored > conceded) + (scored == conceded),
                scored - conceded,
                scored,
            )
            table[team] = list(map(in_64_bits, table[team], deltas))

    def sort_key(entry):
        team, stats = entry
        return [math.inf if stat is None else -stat for stat in stats], (
            math.inf if team is None else team
        )

    ranked = {key: sorted(table.items(), key=sort_key) for key, table in totals.items()}
    return {
        key: [(team, *stats) for team, stats in table] for key, table in ranked.items()
    }


def test_final_tables_and_champions_match_reference(forecast, final_tables):
    expected = Counter(
        (*key, *row) for key, table in final_tables.items() for row in table
    )
    assert Counter(values(forecast.final_tables())) == expected
    assert values(forecast.champions()) == [
        (*key, *table[0]) for key, table in final_tables.items()
    ]


def test_title_probabilities_match_reference(forecast, final_tables):
    titles = Counter(
        (season, table[0][0]) for (season, _), table in final_tables.items()
    )
    actual = keyed(forecast.title_probabilities(), "season_id", "team_id")
    counts = {key: row["championship_count"] for key, row in actual.items()}
    assert counts == {row[:2]: titles[row[:2]] for row in STANDINGS}
    assert all(
        row["title_probability"] == row["championship_count"] / SCENARIOS
        for row in actual.values()
    )


def test_finishing_positions_match_reference(forecast, final_tables):
    positions = defaultdict(list)
    for (season, _), table in final_tables.items():
        for position, (team, *_) in enumerate(table, 1):
            positions[season, team].append(
                (position <= 4, position > len(table) - 3, position)
            )
    actual = {row[:2]: row[2:] for row in values(forecast.finishing_places())}
    assert actual == {
        key: pytest.approx(tuple(np.mean(samples, axis=0)))
        for key, samples in positions.items()
    }


def test_finishing_positions_do_not_collect_season_into_one_group(spark, monkeypatch):
    num_teams = 400
    max_tile_sizes = []
    original = merit.final_merits

    def spy(sides_df, *args):
        max_tile_sizes.append(
            sides_df.groupBy("tile").count().agg({"count": "max"}).first()[0] or 0
        )
        return original(sides_df, *args)

    monkeypatch.setattr(merit, "final_merits", spy)
    standings = literal_table(
        spark,
        [(1, team, 4 * team, 0, 0) for team in range(num_teams)],
        STANDINGS_SCHEMA,
    )
    fixtures = literal_table(
        spark, [(n, 1, n, n + 150, 1.0, 1.0) for n in range(150)], FIXTURES_SCHEMA
    )
    actual_df = SeasonForecast(
        standings, fixtures, 10, SEED, part_load=100
    ).finishing_places()
    assert values(actual_df, "team_id", "mean_position") == [
        (team, num_teams - team) for team in range(num_teams)
    ]
    assert 0 < max(max_tile_sizes) < num_teams / 8


def test_large_season_is_ranked_in_range_partitions_with_one_row_per_outcome(
    spark, monkeypatch
):
    num_teams = 90
    num_scenarios = 1001
    partition_sizes = []

    def spy(outcomes_df, *args):
        partition_sizes.extend(
            size for _, size in values(outcomes_df.groupBy("stretch").count())
        )
        return counted_endings(outcomes_df, *args)

    monkeypatch.setattr("touchline.forecast.places.counted_endings", spy)
    monkeypatch.setattr("touchline.forecast.places.STRETCH_LOAD", 4 * num_scenarios)
    standings = literal_table(
        spark,
        [(1, team, team % 5, team % 2, 3) for team in range(num_teams)],
        STANDINGS_SCHEMA,
    )
    fixtures = literal_table(
        spark, [(n, 1, 3 * n, 3 * n + 4, 0.4, 0.3) for n in range(20)], FIXTURES_SCHEMA
    )
    forecast = SeasonForecast(standings, fixtures, num_scenarios, SEED)
    order = "total_points DESC, goal_difference DESC, goals_scored DESC, team_id"
    ranked = forecast.final_tables().selectExpr(
        "*", f"rank() OVER (PARTITION BY scenario_id ORDER BY {order}) AS n"
    )
    means = ranked.groupBy("season_id", "team_id").agg(
        *exprs("avg(int(n < 5))", "avg(int(n > 87))", "avg(n)")
    )
    assert values(forecast.finishing_places()) == values(means)
    assert len(partition_sizes) > 8 and sum(partition_sizes) < 40 * num_scenarios / 20


def test_final_tables_do_not_replicate_fixture_sides(spark, monkeypatch):
    side_counts, original = [], merit.final_merits

    def spy(sides_df, *args):
        side_counts.append(sides_df.count())
        return original(sides_df, *args)

    monkeypatch.setattr(merit, "final_merits", spy)
    monkeypatch.setattr(scenarios, "TASK_LOAD", 4_000)
    standings = literal_table(
        spark, [(1, team, 0, 0, 0) for team in range(100)], STANDINGS_SCHEMA
    )
    fixtures = literal_table(
        spark, [(n, 1, n, n + 50, 1.0, 1.0) for n in range(50)], FIXTURES_SCHEMA
    )
    assert SeasonForecast(standings, fixtures, 64).final_tables().count() == 100 * 64
    assert sum(side_counts) == 100


def test_fixture_is_sampled_once_for_both_teams_and_skipped_if_title_is_clinched(
    spark, monkeypatch
):
    sampled_seasons, original = [], merit._drawn_words

    def spy(fixtures):
        sampled_seasons.extend(values(fixtures, "season_id"))
        return original(fixtures)

    monkeypatch.setattr(merit, "_drawn_words", spy)
    # Season 1's leader has clinched the title. Season 2's can be tied on points and lose on goal difference.
    teams = [(1, 1, 4, 0, 0), (1, 2, 0, 0, 0), (2, 1, 3, 0, 0), (2, 2, 0, 0, 0)]
    fixtures = literal_table(
        spark, [(season, season, 1, 2, 0.0, 50.0) for season in (1, 2)], FIXTURES_SCHEMA
    )
    titles = SeasonForecast(
        literal_table(spark, teams, STANDINGS_SCHEMA), fixtures, 20
    ).title_probabilities()
    assert values(titles, "season_id", "team_id", "championship_count") == [
        *[(1, 1, 20), (1, 2, 0)],
        *[(2, 1, 0), (2, 2, 20)],
    ]
    assert sampled_seasons == [(2,)]


@pytest.mark.parametrize("beyond", [0, 1])
def test_totals_do_not_overflow_across_scenarios_at_goal_and_fixture_limits(
    spark, beyond
):
    standings = literal_table(
        spark, [(1, team, 0, 0, 0) for team in range(4)], STANDINGS_SCHEMA
    )
    pairings = [(0, 1, 100.0, 0.0), (2, 3, 100.0, 100.0)] * (
        merit.MAX_FIXTURES + beyond
    )
    fixtures = literal_table(
        spark, [(n, 1, *pairing) for n, pairing in enumerate(pairings)], FIXTURES_SCHEMA
    )
    totals = defaultdict(lambda: np.zeros(3, int))
    for score in to_records(scenarios.sample_scenario_scores(fixtures, 9, SEED)):
        for _, team, scored, conceded in iter_score_sides(score):
            deltas = (
                3 * (scored > conceded) + (scored == conceded),
                scored - conceded,
                scored,
            )
            totals[1, score["scenario_id"], team] += deltas
    actual_df = SeasonForecast(standings, fixtures, 9, SEED).final_tables()
    assert values(actual_df) == sorted((*key, *stats) for key, stats in totals.items())


def get_shuffle_keys(df):
    return re.findall(r"Exchange hashpartitioning\((\w+)", get_final_plan(df))


def test_only_skewed_teams_and_large_season_leaders_are_shuffled_by_scenario(spark):
    standings = literal_table(
        spark, [(1, team, 0, 0, 0) for team in range(300)], STANDINGS_SCHEMA
    )
    fixtures = literal_table(
        spark, [(n, 1, n, n + 1, 1.0, 1.0) for n in range(299)], FIXTURES_SCHEMA
    )
    unsplit, split = (
        SeasonForecast(standings, fixtures, 9, part_load=load) for load in (10_000, 100)
    )
    assert (
        get_shuffle_keys(unsplit.final_tables())
        == get_shuffle_keys(unsplit.champions())
        == get_shuffle_keys(split.final_tables())
        == ["tile"]
    )
    assert get_shuffle_keys(split.champions()) == ["season_id", "tile"]
    assert "partial_max(struct" in get_final_plan(split.champions())
    assert "Python" not in get_final_plan(unsplit.title_probabilities())

    skewed_fixtures = fixtures.withColumn("home_team_id", fixtures["home_team_id"] * 0)
    tables = SeasonForecast(
        standings, skewed_fixtures, 9, SEED, part_load=100
    ).final_tables()
    assert sorted(get_shuffle_keys(tables)) == ["season_id", "tile", "tile"]
    goals_df = (
        scenarios.sample_scenario_scores(skewed_fixtures, 9, SEED)
        .groupBy("scenario_id")
        .sum("home_goals")
    )
    assert values(
        tables.filter("team_id = 0"), "scenario_id", "goals_scored"
    ) == values(goals_df)


def test_alias_tables_are_broadcast_after_shuffle_and_fallback_gives_same_samples(
    inputs, scores, monkeypatch
):
    plan = get_final_plan(scenarios.sample_scenario_scores(inputs[1], 1, SEED))
    assert plan.rindex("BroadcastHashJoin") < plan.index(
        "Exchange hashpartitioning(scored_stream"
    )
    monkeypatch.setattr("touchline.forecast.draws.BROADCAST_CELLS", 0)
    actual = values(scenarios.sample_scenario_scores(inputs[1], SCENARIOS, SEED))
    assert Counter(actual) == Counter(tuple(score.values()) for score in scores)


def test_codegen_methods_stay_below_jit_size_limit(inputs, configure, capsys):
    configure(
        {
            "spark.sql.codegen.wholeStage": "true",
            "spark.sql.codegen.factoryMode": "CODEGEN_ONLY",
        }
    )
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.codegen.fallback": "false"}
    )
    forecast = SeasonForecast(*inputs, SCENARIOS, SEED)
    for df in (forecast.champions(), forecast.fixture_importance()):
        df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_winning_points_match_reference(forecast, final_tables):
    expected = [(2, 1, None, None, None, None, None)]
    for season, num_fixtures, leader_points in (
        (1, 6, 12),
        (3, 3, 3),
        (4, 2, 3),
        (5, 3, 8),
        (6, 1, 0),
    ):
        tables = [table for (s, _), table in final_tables.items() if s == season]
        quantiles = np.quantile(
            [table[0][1] for table in tables], [0.1, 0.5, 0.9], method="inverted_cdf"
        )
        tie_probability = np.mean([table[0][1] == table[1][1] for table in tables])
        expected.append(
            (season, num_fixtures, leader_points, *quantiles, tie_probability)
        )
    assert values(forecast.winning_points()) == sorted(expected)


def test_fixture_importance_matches_reference(forecast, scores, final_tables):
    scenario_counts = Counter()
    title_counts = Counter()
    for score in scores:
        champion = final_tables[score["season_id"], score["scenario_id"]][0][0]
        for is_home, team, scored, conceded in iter_score_sides(score):
            key = (
                score["fixture_id"],
                is_home,
                (
                    "win"
                    if scored > conceded
                    else "draw" if scored == conceded else "loss"
                ),
            )
            scenario_counts[key] += 1
            title_counts[key] += team == champion
    actual = keyed(forecast.fixture_importance(), "fixture_id", "is_home", "outcome")
    assert len(actual) == 6 * len(FIXTURES)
    for key, row in actual.items():
        assert (row["scenario_count"], row["title_count"]) == (
            scenario_counts[key],
            title_counts[key],
        )


def test_fixture_importance_counts_scenarios_in_blocks(spark, inputs, monkeypatch):
    row_counts, original = [], importance._counted

    def spy(outcomes_df):
        row_counts.append(outcomes_df.count())
        return original(outcomes_df)

    monkeypatch.setattr(importance, "_counted", spy)
    champions = spark.range(70).selectExpr(
        "4L AS season_id", "id AS scenario_id", "2L AS team_id"
    )
    actual_df = importance.count_outcomes(
        inputs[1].filter("fixture_id = 10"), champions, 70, SEED
    )
    assert values(
        actual_df.groupBy("team_id").sum("scenario_count", "title_count")
    ) == [(1, 70, 0), (2, 70, 70)]
    assert sum(row_counts) == 9


def test_forecast_depends_on_seed_but_not_on_partitioning(inputs, monkeypatch):
    titles = values(SeasonForecast(*inputs, 1001, SEED).title_probabilities())
    assert (
        values(SeasonForecast(*inputs, 1001, SEED + 1).title_probabilities()) != titles
    )
    monkeypatch.setattr(scenarios, "TASK_LOAD", 10_000)
    repartitioned = (df.repartition(5) for df in inputs)
    assert (
        values(SeasonForecast(*repartitioned, 1001, SEED).title_probabilities())
        == titles
    )


@pytest.mark.parametrize("rate", [0.0, 0.05, 1.3, 14.0, 31.9, 100.0, 100.1, 500.0])
def test_samples_are_independent_uncapped_poisson_counts(spark, rate):
    def sample_goals(num_scenarios):
        fixtures = literal_table(
            spark,
            [(fixture_id, 1, 1, 2, rate, rate) for fixture_id in (1, 2)],
            FIXTURES_SCHEMA,
        )
        scores = scenarios.sample_scenario_scores(
            fixtures, num_scenarios, SEED
        ).toArrow()
        scores = scores.sort_by(
            [("fixture_id", "ascending"), ("scenario_id", "ascending")]
        )
        return np.concatenate([scores["home_goals"], scores["away_goals"]]).reshape(
            4, num_scenarios
        )

    samples = sample_goals(100_000)
    if rate == 0:
        assert not samples.any()
        return
    empirical_pmf = np.bincount(samples.ravel()) / samples.size
    assert (
        abs(empirical_pmf.cumsum() - poisson(rate, len(empirical_pmf)).cumsum()).max()
        < 0.004
    )
    assert abs(np.corrcoef(samples) - np.eye(4)).max() < 0.015
    assert (sample_goals(600) == samples[:, :600]).all()


def poisson(rate, size):
    return np.array(
        [
            math.exp(goals * math.log(rate) - rate - math.lgamma(goals + 1))
            for goals in range(size)
        ]
    )


def test_alias_table_encodes_exact_poisson_distribution(spark):
    rates = [1e-9, *np.arange(0.05, 6, 0.05).tolist(), *map(float, range(6, 101))]
    for row in to_records(
        build_alias_tables(literal_table(spark, zip(rates), "rate DOUBLE"))
    ):
        table = np.array(row["table"])
        accept_probs = table / 2**64 + 0.5
        pmf = (
            accept_probs
            + np.bincount(table & row["mask"], 1 - accept_probs, len(table))
        ) / len(table)
        assert pmf == pytest.approx(poisson(row["rate"], len(table)), abs=1e-13)


def test_huge_rates_are_not_clipped(spark):
    teams = [(season, team, 0, 0, 0) for season in (1, 2) for team in (1, 2)]
    standings = literal_table(spark, teams, STANDINGS_SCHEMA)
    fixtures = literal_table(
        spark, [(1, 1, 1, 2, 2e15, 4e15), (2, 2, 1, 2, 1e299, 1e300)], FIXTURES_SCHEMA
    )
    titles = SeasonForecast(standings, fixtures, 100).title_probabilities()
    assert values(titles, "team_id", "title_probability") == [
        (1, 0),
        (1, 0),
        (2, 1),
        (2, 1),
    ]


def test_only_seasons_with_changed_inputs_are_resampled(spark, inputs):
    def count_titles(standings=STANDINGS, fixtures=FIXTURES, seed=SEED, previous=None):
        tables = literal_table(spark, standings, STANDINGS_SCHEMA), literal_table(
            spark, fixtures, FIXTURES_SCHEMA
        )
        return spark.createDataFrame(
            SeasonForecast(*tables, 16, seed).title_counts(previous).toArrow()
        )

    def get_reused(counts_df):
        return {
            season
            for season, is_reused in values(counts_df, "season_id", "reused")
            if is_reused
        }

    first = count_titles()
    # A null moves to another column in season 2, a rate changes in season 4, and season 5 is missing a stored row.
    standings = [
        (2, 1, 1, None, 1) if row[:2] == (2, 1) else row for row in STANDINGS[::-1]
    ]
    fixtures = [(*row[:5], 0.301) if row[0] == 11 else row for row in FIXTURES[::-1]]
    second = count_titles(
        standings,
        fixtures,
        previous=first.filter("NOT (season_id = 5 AND team_id = 0)"),
    )
    assert (
        get_reused(first),
        get_reused(second),
        get_reused(count_titles(seed=SEED + 1, previous=first)),
    ) == (set(), {1, 3, 6}, set())
    assert_same_rows(
        second.drop("reused"), count_titles(standings, fixtures).drop("reused")
    )


def test_duplicate_team_fails_validation(spark, inputs):
    standings = literal_table(spark, [*STANDINGS, STANDINGS[0]], STANDINGS_SCHEMA)
    checks = SeasonForecast(standings, inputs[1]).checks
    assert dict(values(checks, "season_id", "reasons")) == dict.fromkeys(
        SEASONS, ""
    ) | {1: "repeated_teams"}


def test_probability_mass_check(spark):
    rows = [(1, 0.5), (1, 0.5), (2, 0.9), (3, None)]
    titles = literal_table(spark, rows, "season_id BIGINT, title_probability DOUBLE")
    assert values(check_probability_mass(titles)) == [(2, 0.9), (3, None)]


def test_title_odds_backtest_ignores_results_after_cutoff(spark, tables):
    # These matchdays put the first ten results before the cutoff, reproducing the four-team example.
    early = [row | {"matchday": 3} for row in make_four_team_season()[:10]]
    late = [
        make_match(111, 3, 1, (9, 0), matchday=4),
        make_match(112, 4, 2, (0, 9), matchday=4),
    ]
    unpredictable = [
        make_match(1, 1, 2, (0, 1), season=7, matchday=1),
        make_match(2, 3, 1, (5, 0), season=7, matchday=4),
    ]
    backtest_df = backtests.backtest_title_odds(
        spark, tables(raw_matches=early + late + unpredictable)
    )
    assert values(backtest_df) == [
        (7, 1, 0, 0.0, False),
        (7, 2, 3, 1.0, False),
        (2025, 1, 10, pytest.approx(0.792, abs=0.052), False),
        (2025, 2, 9, pytest.approx(0.208, abs=0.052), True),
        (2025, 3, 6, 0.0, False),
        (2025, 4, 2, 0.0, False),
    ]


@pytest.mark.parametrize("fan_in", [1024, 3])
def test_points_distribution_matches_brute_force(spark, fan_in):
    probs = {
        1: [(0.5, 0.3, 0.1), (0.0, 0.0, 0.0), *[(0.02, 0.3, 0.68)] * 5],
        2: [(1.0, 0.0, 0.0), (0.2, 0.2, 0.6)],
    }
    initial_points = {1: 7, 2: None}
    expected = []
    for team, fixtures in probs.items():
        pmf = Counter()
        fixture_outcomes = [
            (
                [
                    (gain, p / sum(fixture))
                    for gain, p in zip((3, 1, 0), fixture, strict=True)
                ]
                if sum(fixture)
                else [(0, 1)]
            )
            for fixture in fixtures
        ]
        for scenario in itertools.product(*fixture_outcomes):
            pmf[
                (initial_points[team] or 0) + sum(gain for gain, _ in scenario)
            ] += math.prod(p for _, p in scenario)
        tail_probs = {
            total: sum(p for other, p in pmf.items() if other >= total) for total in pmf
        }
        expected += [
            (1, team, total, p, tail_probs[total])
            for total, p in pmf.items()
            if p > 1e-6
        ]

    predictions = literal_table(
        spark,
        [
            (1, team, i, *fixture)
            for team, fixtures in probs.items()
            for i, fixture in enumerate(fixtures)
        ],
        """season_id BIGINT, team_id BIGINT, fixture_id BIGINT,
           win_probability DOUBLE, draw_probability DOUBLE, loss_probability DOUBLE""",
    )
    standings = literal_table(
        spark,
        [(1, team, total, 0, 0) for team, total in initial_points.items()],
        STANDINGS_SCHEMA,
    )
    actual_df = points.compute_final_points_distribution(standings, predictions, fan_in)
    assert_same_rows(actual_df, literal_table(spark, expected, actual_df.schema))


@pytest.fixture(scope="module")
def tight_seasons():
    """Generate small random seasons as {match_id: (home, away, score)}, each with six unplayed matches."""
    rng = random.Random(3)
    return {
        season: {
            100 * season
            + i: (
                *rng.sample(range(5), 2),
                rng.choice([(1, 0), (0, 0)]) if i >= 6 else None,
            )
            for i in range(20)
        }
        for season in range(150)
    }


def final_points(matches, winners):
    """Return points per team, taking unplayed results from ``winners`` and defaulting to a draw."""
    table = Counter(
        {team: 0 for home, away, _ in matches.values() for team in (home, away)}
    )
    for match_id, (home, away, score) in matches.items():
        winner = winners.get(match_id) if score is None else home if score[0] else None
        table.update({home: 1, away: 1} if winner is None else {winner: 3})
    return table


def collect_verified_verdicts(spark, seasons, *extra_rows, **options):
    """Return each team's elimination verdict, verifying the proof for every team that can finish first."""
    rows = [
        make_match(key, *match, season=season)
        for season, matches in seasons.items()
        for key, match in matches.items()
    ]
    verdicts, winners = {}, defaultdict(dict)
    for row in to_records(
        compute_elimination_proofs(
            validated_matches(
                create_input_df(spark, "raw_matches", [*rows, *extra_rows])
            ),
            **options,
        )
    ):
        verdicts[row["season_id"], row["team_id"]] = row["verdict"]
        winners[row["season_id"], row["team_id"]][row["match_id"]] = row["winner_id"]
        assert (
            row["match_id"] is None
            or row["winner_id"] in seasons[row["season_id"]][row["match_id"]][:2]
        )
    for (season, team), verdict in verdicts.items():
        if verdict == "possible":
            table = final_points(
                seasons[season], winners[season, None] | winners[season, team]
            )
            assert table[team] == max(table.values())
    return verdicts


def test_elimination_matches_brute_force_and_proofs_are_valid(spark, tight_seasons):
    verdicts = collect_verified_verdicts(
        spark, tight_seasons, make_match(-1, 0, 1, season=0, status="CANCELLED")
    )
    assert set(verdicts.values()) == {
        "possible",
        "out_of_reach",
        "squeezed_out",
        "baseline",
    }
    for season, matches in tight_seasons.items():
        unplayed = {
            match_id: (home, away)
            for match_id, (home, away, score) in matches.items()
            if score is None
        }
        outcomes = itertools.product(*([*teams, None] for teams in unplayed.values()))
        tables = [
            final_points(matches, dict(zip(unplayed, outcome, strict=True)))
            for outcome in outcomes
        ]
        for team in tables[0]:
            assert (verdicts[season, team] == "possible") == any(
                table[team] == max(table.values()) for table in tables
            )


def test_splitting_search_at_every_backtrack_preserves_verdicts(spark):
    # Points for teams 0 to 5 and their unplayed matches, chosen so that the search for team 0 takes several passes.
    races = [
        ([10, 4, 7, 8, 8, 4], [(1, 3), (5, 2), (1, 4), (3, 4), (2, 4), (2, 5), (4, 1)]),
        ([10, 4, 9, 4, 9, 4], [(1, 4), (5, 4), (2, 1), (2, 3), (4, 1), (5, 3), (5, 2)]),
        ([10, 6, 7, 6, 9, 7], [(4, 5), (3, 1), (5, 1), (3, 5), (2, 1), (2, 4), (1, 2)]),
    ]
    seasons = {}
    for season, (table, pairs) in enumerate(races):
        draws = [
            (team, 100 + draw, (0, 0))
            for team, total in enumerate(table)
            for draw in range(total)
        ]
        seasons[season] = dict(
            enumerate([(*pair, None) for pair in pairs] + draws, season * 100)
        )
    verdicts = collect_verified_verdicts(spark, seasons, dead_ends_per_pass=1)
    assert [verdicts[season, 0] for season in seasons] == [
        "possible",
        "possible",
        "squeezed_out",
    ]
    assert verdicts == collect_verified_verdicts(spark, seasons)


def test_elimination_solves_season_with_over_5000_contested_matches(spark):
    # 73 teams on 0 points have 144 matches each to play, so drawing them all gives each 144 points.
    # Team 100 has finished on 143 points in the first season, and on 144 in the second.
    schedule = [(*pair, None) for pair in itertools.permutations(range(73), 2)]
    played = {
        1: [(100, 101, (1, 0))] * 47 + [(100, 101, (0, 0))] * 2,
        2: [(100, 101, (1, 0))] * 48,
    }
    seasons = {
        season: dict(enumerate(schedule + results, season * 10_000))
        for season, results in played.items()
    }
    verdicts = collect_verified_verdicts(spark, seasons)
    assert (verdicts[1, 100], verdicts[2, 100], verdicts[1, 101]) == (
        "squeezed_out",
        "possible",
        "out_of_reach",
    )


@pytest.fixture
def searchers(monkeypatch):
    """Record the number of match sides and branches passed to each search task."""
    input_sizes = []

    def spy(df, keys, *args):
        counts = df.groupBy(*keys).agg(
            *exprs("count(side) AS sides", "count(fixed) AS branches")
        )
        input_sizes.extend(values(counts, "sides", "branches"))
        return map_groups(df, keys, *args)

    monkeypatch.setattr("touchline.forecast.elimination.map_groups", spy)
    return input_sizes


def make_race_seasons(*races):
    """Build one season per race, each given as (points indexed by team id, team pairs still to play)."""
    seasons = {}
    for season, (table, pairs) in enumerate(races):
        draws = [
            (team, 100 * (team + 1) + draw, (0, 0))
            for team, total in enumerate(table)
            for draw in range(total)
        ]
        seasons[season] = dict(
            enumerate([(*pair, None) for pair in pairs] + draws, season * 10_000)
        )
    return seasons


def test_each_search_receives_one_connected_component(spark, searchers):
    # Team 0 has finished on 30 points. Four pairs of rivals meet, and all play team 9, which cannot overtake it.
    # In the second season, two pairs exceed 30 points with any result. In the third, two 3-cycles need a win each.
    pairs = [(1, 2), (3, 4), (5, 6), (7, 8), *((rival, 9) for rival in range(1, 9))]
    triangles = [(1, 2), (2, 3), (3, 1), (4, 5), (5, 6), (6, 4), *pairs[3:]]
    seasons = make_race_seasons(
        ([30, *[29] * 8, 6], pairs),
        ([*[30] * 5, *[29] * 4, 6], pairs),
        ([30, *[29, 27, 26] * 2, 29, 29, 6], triangles),
    )
    verdicts = collect_verified_verdicts(spark, seasons)
    assert [verdicts[season, 0] for season in seasons] == [
        "possible",
        "squeezed_out",
        "possible",
    ]
    assert [sides for sides, _ in searchers] == [6, 6]


def test_pruning_and_sum_bounds_resolve_chain_and_infeasible_cycle_without_search(
    spark, searchers
):
    # In the chain, each rival can take one win, which can only be assigned once its other match is fixed as a loss.
    chain = [30, 27, 27, 27, 30], [(1, 2), (2, 3), (3, 4)]
    cycle = [30, 29, 28, 28], [(1, 2), (2, 3), (3, 1)]
    verdicts = collect_verified_verdicts(spark, make_race_seasons(chain, cycle))
    assert (verdicts[0, 0], verdicts[1, 0], searchers) == (
        "possible",
        "squeezed_out",
        [],
    )


def test_tied_teams_outside_component_share_one_search(spark, searchers):
    verdicts = collect_verified_verdicts(
        spark, make_race_seasons(([29, 27, 26, *[30] * 12], [(0, 1), (1, 2), (2, 0)]))
    )
    assert {verdicts[0, team] for team in range(15)} == {"possible"} and searchers == [
        (6, 1)
    ]


def test_reused_solver_matches_brute_force_for_every_query():
    rng = random.Random(8)
    for _ in range(60):
        table, pairs = [rng.randint(4, 9) for _ in range(5)], [
            rng.sample(range(5), 2) for _ in range(6)
        ]
        sides = [
            [*edge, key, table[edge[0]]]
            for key, pair in enumerate(pairs)
            for edge in (pair, pair[::-1])
        ]
        solver, matches = ComponentSolver(sorted(sides)), {
            key: (*pair, None) for key, pair in enumerate(pairs)
        }
        outcomes = itertools.product(*([*pair, None] for pair in pairs))
        gains = [
            final_points(matches, dict(enumerate(outcome))) for outcome in outcomes
        ]
        for contender, points_cap in itertools.product([None, 0, 1], range(9, 13)):
            wins, branches = None, [([], 0)]
            while branches and wins is None:
                wins, unexplored = solver.search(
                    contender, points_cap, *branches.pop(), dead_ends=1
                )
                branches += unexplored
            contender_wins = {
                key: contender for key, pair in enumerate(pairs) if contender in pair
            }
            candidates = (
                gains
                if wins is None
                else [final_points(matches, dict(wins) | contender_wins)]
            )
            best = min(
                max(table[team] + gain[team] for team in gain if team != contender)
                for gain in candidates
            )
            assert (best <= points_cap) == (wins is not None)
