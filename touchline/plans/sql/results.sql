-- uses: validated_matches
SELECT *, timezone('UTC', match_date)::DATE AS played_on FROM validated_matches WHERE status = 'FINISHED'
