FROM match_updates
WHERE id IS NOT NULL AND lastupdated IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastupdated DESC, update_id DESC) = 1
