WITH {warehouse_tables}
SELECT ('0x' || substr(md5(team_name || chr(31) || game_id), 1, 15))::BIGINT AS team_id, team_name, game_id, region, location,
  false AS is_disbanded
FROM t_load
