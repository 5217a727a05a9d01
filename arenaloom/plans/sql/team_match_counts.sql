WITH {warehouse_tables},
sides AS (SELECT team1_id AS team_id FROM match_series UNION ALL SELECT team2_id FROM match_series),
counts AS (SELECT team_id, count(*) AS n FROM sides GROUP BY team_id)
SELECT t.team_id, t.team_name, t.game_id, COALESCE(c.n, 0)::BIGINT AS total_matches_played
FROM teams t LEFT JOIN counts c USING (team_id)
ORDER BY total_matches_played DESC, team_name, team_id
