-- uses: latest_updates as raw_matches, predict_matches
SELECT * EXCLUDE (prediction_date) FROM predict_matches
