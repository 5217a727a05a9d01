WITH {warehouse_tables}
SELECT team_name, game_id, region, location, false AS is_disbanded FROM t_load
