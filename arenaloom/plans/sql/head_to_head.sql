WITH {warehouse_tables}
SELECT least(team1_id, team2_id) AS team_a, greatest(team1_id, team2_id) AS team_b, count(*)::BIGINT AS series,
  count(*) FILTER (WHERE series_winner_team_id = least(team1_id, team2_id))::BIGINT AS wins_a,
  count(*) FILTER (WHERE series_winner_team_id = greatest(team1_id, team2_id))::BIGINT AS wins_b
FROM match_series WHERE team1_id <> team2_id GROUP BY ALL
