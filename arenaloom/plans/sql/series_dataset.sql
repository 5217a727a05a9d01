WITH {warehouse_tables}
SELECT s.series_lp_matchid, s.game_id, COALESCE((SELECT min(NULLIF(g.game_name, '')) FROM game_config g WHERE g.game_id = s.game_id), s.game_id) AS game_name,
  year(s.series_date)::INT AS year, s.series_date, t.tournament_name, t.start_date AS tournament_start, t.tournament_weight, t.prize_pool,
  a.team_name AS team1_name, a.region AS team1_region, b.team_name AS team2_name, b.region AS team2_region,
  s.team1_series_score, s.team2_series_score, w.team_name AS winner_name, s.best_of, s.is_forfeit
FROM match_series s JOIN tournaments t USING (tournament_id)
JOIN teams a ON a.team_id = s.team1_id JOIN teams b ON b.team_id = s.team2_id LEFT JOIN teams w ON w.team_id = s.series_winner_team_id
