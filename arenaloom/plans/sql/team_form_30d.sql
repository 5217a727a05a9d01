WITH {warehouse_tables},
ap AS (
  SELECT series_lp_matchid, 1 AS side, team1_id AS team_id, series_date, series_winner_team_id FROM match_series
  UNION ALL SELECT series_lp_matchid, 2, team2_id, series_date, series_winner_team_id FROM match_series
)
SELECT a.series_lp_matchid, a.side, a.team_id, count(b.team_id)::BIGINT AS prior_series,
  count(b.team_id) FILTER (WHERE b.series_winner_team_id = b.team_id)::BIGINT AS prior_wins
FROM ap a LEFT JOIN ap b ON b.team_id = a.team_id AND b.series_date >= a.series_date - INTERVAL 30 DAY AND b.series_date < a.series_date
GROUP BY a.series_lp_matchid, a.side, a.team_id
