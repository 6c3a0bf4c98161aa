-- uses: screened_fixtures
SELECT fixture_id, feature_rows, skip_reason FROM screened_fixtures WHERE skip_reason IS NOT NULL
