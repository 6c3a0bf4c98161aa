from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import numpy as np

from tests.support import parse_utc, to_records
from touchline.functions import dates, keys, numbers, scores
from touchline.functions.expressions import literal_table


def evaluate_column(spark, column, schema, rows):
    return [
        row["value"]
        for row in to_records(
            literal_table(spark, rows, schema).select(column.alias("value"))
        )
    ]


def test_safe_integer_parses_only_plain_integers(spark):
    cases = {" 2": 2, "+1": 1, "03": 3, "-1": -1, "\t7\n": 7, str(2**63 - 1): 2**63 - 1}
    cases |= dict.fromkeys(
        [None, "", "x", "2.0", "1e1", "２", "1 2", "\x012", "\xa02", str(2**63)]
    )
    assert evaluate_column(
        spark, scores.safe_integer("text"), "text STRING", zip(cases)
    ) == list(cases.values())


def test_match_points_require_finished_match_and_both_scores(spark):
    rows = [
        (2, 1, True),
        (1, 1, True),
        (0, 1, True),
        (None, 1, True),
        (2, 1, False),
        (2, 1, None),
    ]
    points = evaluate_column(
        spark, scores.match_points("a", "b", "done"), "a INT, b INT, done BOOLEAN", rows
    )
    assert points == [3, 1, 0, None, None, None]


def test_surrogate_key_distinguishes_null_positions(spark):
    hashed = evaluate_column(
        spark,
        keys.surrogate_key("a", "b"),
        "a BIGINT, b BIGINT",
        [(1, 101), (1, None), (None, 1)],
    )
    assert hashed[0] == "2136581110a6bc7862c4303fc79af937"
    assert len(set(hashed) - {None}) == 3


def test_rounded_ratio_rounds_exact_quotient_half_away_from_zero(spark):
    rows = [
        (total, count)
        for total in range(-120, 121)
        for count in (1, 3, 8, 40, 200, 1000)
    ]
    expected = [
        float((Decimal(total) / count).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for total, count in rows
    ]
    assert (
        evaluate_column(
            spark, numbers.rounded_ratio("a", "b"), "a BIGINT, b BIGINT", rows
        )
        == expected
    )


def test_points_per_game_is_zero_for_null_points_or_no_games(spark):
    rows = [(23, 40), (None, 3), (0, 0)]
    assert evaluate_column(
        spark, numbers.points_per_game("a", "b"), "a BIGINT, b BIGINT", rows
    ) == [0.58, 0, 0]


def test_predictions_round_half_to_even(spark):
    midpoints = (np.arange(1000) + 0.5) / 1000
    assert (
        evaluate_column(
            spark, numbers.round_prediction("p"), "p DOUBLE", zip(midpoints)
        )
        == midpoints.round(3).tolist()
    )


def test_goal_rates_must_be_finite_and_non_negative(spark):
    rows = zip([0.0, 1.5, None, -0.1, float("nan"), float("inf")])
    assert evaluate_column(
        spark, numbers.are_valid_goal_rates("r"), "r DOUBLE", rows
    ) == [True, True, False, False, False, False]


def test_utc_date_truncates_timestamps_in_utc(spark):
    rows = zip(
        [
            parse_utc("2026-01-01T00:00"),
            parse_utc("2025-12-31T23:59:59.9"),
            parse_utc("1969-12-31T23:59:59.5"),
        ]
    )
    expected = [date(2026, 1, 1), date(2025, 12, 31), date(1969, 12, 31)]
    assert evaluate_column(spark, dates.utc_date("t"), "t TIMESTAMP", rows) == expected


def test_naive_datetimes_are_treated_as_utc(spark):
    for timestamp in (
        datetime(2026, 4, 15, 18),
        datetime(2026, 4, 15, 20, tzinfo=timezone(timedelta(hours=2))),
    ):
        assert evaluate_column(
            spark, dates.timestamp_literal(timestamp), "x INT", [(0,)]
        ) == [parse_utc("2026-04-15T18:00")]


def test_is_current_includes_start_and_end_dates(spark):
    today = date(2026, 4, 15)
    future_date = date(2026, 5, 1)
    rows = [(today, today), (future_date, None), (today, None), (None, None)]
    assert evaluate_column(
        spark, dates.is_current("a", "b", today), "a DATE, b DATE", rows
    ) == [True, False, None, None]
