WITH {warehouse_tables}
SELECT src_seq, match2id, game_id, reject_reason,
  CASE WHEN reject_reason IS NULL THEN tournament_id END AS tournament_id,
  CASE WHEN reject_reason IS NULL THEN series_date END AS series_date,
  CASE WHEN reject_reason IS NULL THEN team1_id END AS team1_id,
  CASE WHEN reject_reason IS NULL THEN team2_id END AS team2_id,
  CASE WHEN reject_reason IS NULL THEN team1_series_score END AS team1_series_score,
  CASE WHEN reject_reason IS NULL THEN team2_series_score END AS team2_series_score,
  CASE WHEN reject_reason IS NULL THEN series_winner_team_id END AS series_winner_team_id,
  CASE WHEN reject_reason IS NULL THEN best_of END AS best_of,
  CASE WHEN reject_reason IS NULL THEN is_forfeit END AS is_forfeit,
  CASE WHEN reject_reason IS NULL THEN tier END AS tier
FROM normalized_matches
