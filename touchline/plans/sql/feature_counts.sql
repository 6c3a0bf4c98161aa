-- uses: match_features
SELECT count(*) AS feature_rows, count(DISTINCT fixture_id) AS fixtures FROM match_features
