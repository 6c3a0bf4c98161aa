-- uses: team_versions
SELECT team_id, version_no, md5(team_id || '-' || epoch_us(valid_from)) AS team_key,
       * EXCLUDE (team_id, version_no), valid_to IS NULL AS is_current
FROM team_versions
