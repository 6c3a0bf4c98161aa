import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression

from tests.builders import make_four_team_season, create_input_df, make_match
from tests.support import parse_utc, run_sql, values
from touchline.functions.expressions import literal_table
from touchline.learning import matches, neighbours, styles, tuning
from touchline.learning.linear import fit_to_convergence, build_training_set
from touchline.operators.validation import validated_matches
from touchline.plans import models
from touchline.plans.sql import build_query
from touchline.sources.warehouse import Warehouse

PROFILE_SCHEMA = "season_id BIGINT, team_id BIGINT, " + ", ".join(
    f"{name} DOUBLE" for name in styles.PROFILE_COLUMNS
)


@pytest.fixture(scope="module")
def history(medium_dir):
    return run_sql(build_query("validated_matches"), medium_dir).to_pandas()


def test_outcome_model_beats_class_prior_baseline_on_holdout(
    spark, medium_dir, history, warehouse_dir
):
    predictions = models.learn_match_outcomes(
        spark, medium_dir, warehouse_dir
    ).toPandas()
    results = history[history.status == "FINISHED"]
    is_train = results.match_date < parse_utc("2025-07-01")
    assert sorted(predictions.match_id) == sorted(results.match_id[~is_train])

    probs = predictions[["home_win", "draw", "away_win"]].to_numpy()
    assert probs.min() > 0 and probs.sum(axis=1) == pytest.approx(1)
    labels = predictions.outcome.map({"home": 0, "draw": 1, "away": 2})
    train_outcomes = np.sign(results.away_team_score - results.home_team_score)[
        is_train
    ]
    priors = train_outcomes.value_counts(normalize=True).sort_index().to_numpy()
    assert (
        -np.log(probs[predictions.index, labels]).mean()
        < 0.98 * -np.log(priors[labels]).mean()
    )
    model_df = Warehouse(spark, warehouse_dir).read("models/match_outcomes")
    assert model_df.count() == 3 * (len(matches.MATCH_FEATURES) + 1)


def test_goal_model_beats_mean_baseline_on_holdout(spark, medium_dir, history):
    predictions = models.learn_goal_rates(spark, medium_dir).toPandas()
    is_train = history.match_date < parse_utc("2025-07-01")
    assert sorted(predictions.match_id) == sorted(history.match_id[~is_train])
    assert (predictions[["lambda_home", "lambda_away"]] > 0).all(axis=None)

    played = predictions.dropna()
    goals = played[["home_goals", "away_goals"]].to_numpy()
    means = (
        history[is_train & (history.status == "FINISHED")][
            ["home_team_score", "away_team_score"]
        ]
        .mean()
        .to_numpy()
    )
    rates = played[["lambda_home", "lambda_away"]].to_numpy()
    assert ((rates - goals) ** 2).mean() < 0.96 * ((means - goals) ** 2).mean()


def test_features_do_not_leak_same_day_or_future_results(spark):
    def build_features(changed_score):
        games = [
            make_match(1, 1, 2, (1, 0)),
            make_match(2, 1, 3, changed_score, day=6.9),
            make_match(3, 2, 1, (1, 1), day=7),
            make_match(4, 3, 1, day=8),
        ]
        features_df = matches.build_match_features(
            validated_matches(create_input_df(spark, "raw_matches", games))
        )
        return values(features_df, "match_id", *matches.MATCH_FEATURES)

    before = build_features((0, 0))
    after = build_features((5, 2))
    assert before[:3] == after[:3] and before[3] != after[3]
    assert build_features((20, 0))[3] != build_features((30, 0))[3]


@pytest.mark.parametrize("job", [models.learn_match_outcomes, models.learn_goal_rates])
def test_predictions_are_independent_of_partitioning(spark, odd_dir, configure, job):
    first_run = values(job(spark, odd_dir, cutoff=parse_utc("2026-03-01")))
    configure(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    )
    assert (
        first_run
        and values(job(spark, odd_dir, cutoff=parse_utc("2026-03-01"))) == first_run
    )


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        (models.learn_match_outcomes, 10),
        (models.learn_goal_rates, 12),
        (models.learn_final_points, 4),
    ],
)
def test_models_predict_without_training_history(spark, tables, job, rows):
    predictions = values(job(spark, tables(raw_matches=make_four_team_season())))
    assert len(predictions) == rows and all(0 < row[-1] < 20 for row in predictions)


def test_final_points_model_beats_linear_extrapolation(spark, medium_dir):
    scored = models.learn_final_points(spark, medium_dir).toPandas()
    max_points = scored.early_points + 3 * (scored.total_matches - scored.early_matches)
    assert (
        len(scored) >= 300
        and scored.predicted_points.between(scored.early_points, max_points).all()
    )
    baseline = scored.early_points * scored.total_matches / scored.early_matches
    mae, baseline_mae = (
        (pred - scored.final_points).abs().mean()
        for pred in (scored.predicted_points, baseline)
    )
    assert mae < 0.97 * baseline_mae


def test_recalibration_matches_isotonic_regression(spark, odd_dir):
    backtest = run_sql(build_query("backtest_predictions"), odd_dir).to_pandas()
    fitted = (
        models.learn_probability_recalibration(spark, odd_dir)
        .toPandas()
        .sort_values("thousandths")
    )
    for outcome, column in matches.OUTCOMES.items():
        counts = (
            (backtest.outcome == outcome)
            .groupby((backtest[column] * 1000).round())
            .agg(["count", "sum"])
        )
        actual = fitted[fitted.outcome == outcome]
        assert (
            actual[["thousandths", "forecasts", "hits"]].values.tolist()
            == counts.reset_index().values.tolist()
        )
        forecasts, hits = (
            np.append(0, counts[name].cumsum()) for name in ("count", "sum")
        )
        expected = [
            max(
                ((hits[i + 1 :] - hits[j]) / (forecasts[i + 1 :] - forecasts[j])).min()
                for j in range(i + 1)
            )
            for i in range(len(counts))
        ]
        assert actual.calibrated_probability.tolist() == pytest.approx(expected)


def test_recalibrated_predictions_reflect_backtest_outcomes(spark, tables):
    # Only match 2 can be backtested. It was a home win, so home wins calibrate to 1 and the other outcomes to 0.
    games = [
        make_match(1, 1, 2, (1, 1)),
        make_match(2, 1, 2, (2, 0), day=7),
        make_match(3, 1, 2, day=14),
    ]
    calibrated_df = models.recalibrated_predictions(spark, tables(raw_matches=games))
    assert values(calibrated_df, "fixture_id", "home_win", "draw", "away_win") == [
        (3, 1, 0, 0)
    ]


def test_recalibration_handles_unseen_probabilities(spark):
    steps = [
        (outcome, *step)
        for outcome in matches.OUTCOMES
        for step in ((200, 0.25), (600, 0.5))
    ]
    calibration_df = literal_table(
        spark,
        steps,
        "outcome STRING, thousandths BIGINT, calibrated_probability DOUBLE",
    )
    raw_df = literal_table(
        spark,
        [(0.0, 0.599, 0.6), (1.0, 0.2, 0.1)],
        "home_win DOUBLE, draw DOUBLE, away_win DOUBLE",
    )
    assert values(tuning.recalibrate(raw_df, calibration_df)) == [
        (0.25, 0.25, 0.5),
        (0.5, 0.25, 0.25),
    ]


def test_low_score_dependence_matches_grid_search(spark):
    rng = random.Random(5)
    home_rates = [0, 0.4, 1.2, 2.5, 9]
    away_rates = [0.7, 1.1, 4]
    rows = [
        (
            competition,
            rng.choice(home_rates),
            rng.choice(away_rates),
            rng.randrange(3),
            rng.randrange(2),
        )
        for competition in range(60)
        for _ in range(1 + competition)
    ]
    grid = np.linspace(-0.3, 0.3, 60_001)
    log_likelihood = defaultdict(float)
    match_counts = Counter()
    for competition, home_rate, away_rate, *score in rows:
        slope = {
            (0, 0): -home_rate * away_rate,
            (0, 1): home_rate,
            (1, 0): away_rate,
            (1, 1): -1,
        }.get(tuple(score))
        if home_rate > 0 and slope is not None:
            factors = 1 + slope * grid
            log_likelihood[competition] += np.log(
                factors, where=factors > 0, out=np.full_like(grid, -np.inf)
            )
            match_counts[competition] += 1
    schema = "competition_id BIGINT, lambda_home DOUBLE, lambda_away DOUBLE, home_goals BIGINT, away_goals BIGINT"
    backtest_df = literal_table(spark, rows, schema)
    assert values(tuning.fit_low_score_dependence(backtest_df)) == [
        (
            competition,
            match_counts[competition],
            pytest.approx(grid[curve.argmax()], abs=0.0004),
        )
        for competition, curve in sorted(log_likelihood.items())
    ]


def test_style_clusters_are_compact_deterministic_and_persisted(
    spark, small_dir, warehouse_dir
):
    styles_df = models.learn_team_styles(spark, small_dir, warehouse_dir)
    styles_pdf = styles_df.toPandas()
    points = styles_pdf[list(styles.PROFILE_COLUMNS)].to_numpy()
    labels = styles_pdf["style"].to_numpy()
    centroids = np.array(
        values(Warehouse(spark, warehouse_dir).read("models/team_styles"))
    )
    assert (
        centroids[:, 0].tolist() == list(range(6))
        and centroids[:, -1].tolist() == np.bincount(labels).tolist()
    )
    sq_distances = ((points[:, None] - centroids[:, 1:-1]) ** 2).sum(axis=2)
    assert (sq_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        sq_distances[styles_pdf.index, labels].sum()
        <= 0.52 * ((points - points.mean(axis=0)) ** 2).sum()
    )
    assert values(
        styles.with_styles(styles_df.drop("style").repartition(3), models.DEFAULT_SEED)
    ) == values(styles_df)


def test_clustering_handles_fewer_profiles_than_clusters(spark):
    profiles_df = literal_table(
        spark,
        [(1, 1, 1, 1, 1, 1), (1, 2, 1, 1, 1, 1), (1, 3, 2, 0, 2, 0)],
        PROFILE_SCHEMA,
    )
    style_by_team = dict(values(styles.with_styles(profiles_df, 1), "team_id", "style"))
    assert style_by_team[1] == style_by_team[2] and {
        style_by_team[1],
        style_by_team[3],
    } == {0, 1}


def make_scattered_profiles():
    rng = random.Random(6)
    random_profiles = [
        (season, team, *(rng.randrange(12) / 4 for _ in range(4)))
        for season in range(5)
        for team in range(40)
    ]
    identical_profiles = [(9, team, 1, 1, 1, 1) for team in range(100, 190)]
    single_team_profiles = [
        (season, 0, 9, 9, 9, rng.choice([9, season])) for season in range(10, 70)
    ]
    return random_profiles + identical_profiles + single_team_profiles


FEW_PROFILES = [(1, 1, 0, 0, 0, 0), (2, 1, 0, 0, 0, 1), (1, 2, 3, 4, 0, 0)]


@pytest.mark.parametrize(
    "rows", [make_scattered_profiles(), FEW_PROFILES], ids=["many", "few"]
)
def test_nearest_neighbours_match_brute_force(spark, monkeypatch, rows):
    monkeypatch.setattr(neighbours, "_SEEKERS_PER_TASK", 20)
    vectors = {row[:2]: np.array(row[2:]) for row in rows}

    def euclidean(left, right):
        return np.linalg.norm(vectors[left] - vectors[right])

    actual = values(
        neighbours.find_similar_team_seasons(
            literal_table(spark, rows, PROFILE_SCHEMA), cell_size=16
        )
    )
    expected = [
        (*key, rank, pytest.approx(distance))
        for key in sorted(vectors)
        for rank, distance in enumerate(
            sorted(euclidean(key, other) for other in vectors if other[1] != key[1])[
                :5
            ],
            1,
        )
    ]
    assert [(*row[:3], row[-1]) for row in actual] == expected
    assert len({(*row[:2], *row[3:5]) for row in actual}) == len(actual)
    assert all(
        row[1] != row[4] and row[5] == pytest.approx(euclidean(row[:2], row[3:5]))
        for row in actual
    )


def test_fit_continues_past_iteration_limit_until_converged(spark):
    df = spark.range(60).selectExpr(
        "id % 7 AS x", "id % 5 + id % 7 AS y", "id % 7 + id % 3 > 4 AS label"
    )
    training_df = build_training_set(df, ["x", "y"], "label")
    model = fit_to_convergence(
        LogisticRegression(regParam=0.01), training_df, iterations=2
    )
    assert model.summary.totalIterations > 2
    assert model.summary.objectiveHistory[-1] == pytest.approx(
        model.summary.objectiveHistory[-2], rel=1e-5
    )
