WITH {warehouse_tables}
SELECT series_lp_matchid, 1 AS side, team1_id AS team_id FROM match_series
UNION ALL
SELECT series_lp_matchid, 2 AS side, team2_id AS team_id FROM match_series
