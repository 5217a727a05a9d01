SELECT wiki, map_name, count(*)::BIGINT AS maps, count(*) FILTER (WHERE winner = '1')::BIGINT AS team1_wins,
  CASE WHEN count(*) FILTER (WHERE winner IN ('1', '2')) > 0
       THEN count(*) FILTER (WHERE winner = '1') / count(*) FILTER (WHERE winner IN ('1', '2')) END AS team1_win_share,
  avg(team1_score + team2_score) AS avg_rounds
FROM raw_maps WHERE map_name IS NOT NULL GROUP BY wiki, map_name
