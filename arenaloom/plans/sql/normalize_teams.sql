WITH {warehouse_tables}
SELECT src_seq, team_name, game_id, region, location, false AS is_disbanded FROM t_norm WHERE team_name IS NOT NULL
