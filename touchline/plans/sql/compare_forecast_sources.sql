-- uses: predict_matches, outcomes_from_rates, stream_match_state
WITH errors AS (
    SELECT own.season_id, (home_team_score > away_team_score)::INT AS won,
           (home_team_score = away_team_score)::INT AS drew, (home_team_score < away_team_score)::INT AS lost,
           (win_probability - won) ^ 2 + (draw_probability - drew) ^ 2 + (loss_probability - lost) ^ 2 AS ours,
           (home_win - won) ^ 2 + (draw - drew) ^ 2 + (away_win - lost) ^ 2 AS theirs
    FROM predict_matches own
    JOIN outcomes_from_rates supplied USING (fixture_id, season_id)
    LEFT JOIN stream_match_state state
      ON match_id = own.fixture_id AND status = 'FINISHED' AND home_team_score >= 0 AND away_team_score >= 0
     AND match_date > prediction_date
    WHERE is_home
)
SELECT season_id, count(*) AS paired, count(ours) AS settled, avg(ours) AS own_error, avg(theirs) AS supplied_error,
       stddev_samp(ours - theirs) / sqrt(count(ours)) AS standard_error
FROM errors GROUP BY ROLLUP (season_id)
