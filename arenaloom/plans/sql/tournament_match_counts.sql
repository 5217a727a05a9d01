WITH {warehouse_tables},
counts AS (SELECT tournament_id, count(*)::BIGINT AS number_of_matches FROM match_series GROUP BY tournament_id)
SELECT t.tournament_id, t.tournament_name, t.game_id, t.start_date, t.end_date, c.number_of_matches
FROM tournaments t JOIN counts c USING (tournament_id)
ORDER BY number_of_matches DESC, start_date DESC, tournament_id
