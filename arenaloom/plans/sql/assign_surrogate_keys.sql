WITH {warehouse_tables}
SELECT tournament_name, game_id, start_date, tournament_id FROM tournaments
