WITH {warehouse_tables}
SELECT tournament_id, tournament_name, game_id, start_date, end_date, tier, tournament_weight FROM tournaments
WHERE end_date > DATE '2023-12-31' AND tournament_id NOT IN (SELECT tournament_id FROM match_series)
ORDER BY tier ASC NULLS LAST, start_date DESC NULLS FIRST, tournament_id
