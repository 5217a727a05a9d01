WITH {warehouse_tables}
SELECT player_id, player_nickname, game_id, curr_role FROM players
WHERE NOT coalesce(curr_role IS NOT NULL AND trim(curr_role) <> ''
  AND lower(trim(curr_role)) NOT IN ('igl', 'in-game leader', 'rifler', 'awp', 'lurker', 'coach', 'entry fragger', 'support'), false)
