WITH RECURSIVE {warehouse_tables},
links AS (
  SELECT team1_id AS a, team2_id AS b FROM match_series UNION SELECT team2_id, team1_id FROM match_series
),
reached(team_id, other) AS (
  SELECT a, a FROM links UNION SELECT r.team_id, l.b FROM reached r JOIN links l ON l.a = r.other
),
pools AS (
  SELECT team_id, min(other) AS pool_id FROM reached GROUP BY team_id
)
SELECT p.team_id, t.game_id, p.pool_id, count(*) OVER (PARTITION BY p.pool_id) AS pool_teams, n.series AS pool_series
FROM pools p JOIN teams t USING (team_id)
JOIN (SELECT q.pool_id, count(*) AS series FROM match_series s JOIN pools q ON q.team_id = s.team1_id GROUP BY q.pool_id) n USING (pool_id)
