-- uses: validated_sides, team_versions
SELECT match_id, is_home, match_date, side.team_id, opponent_team_id,
       own.version_no AS team_version, own.coach, own.stadium,
       other.version_no AS opponent_version, other.coach AS opponent_coach
FROM validated_sides AS side
ASOF LEFT JOIN team_versions AS own ON own.team_id = side.team_id AND match_date >= own.valid_from
ASOF LEFT JOIN team_versions AS other ON other.team_id = opponent_team_id AND match_date >= other.valid_from
