WITH l AS (SELECT wiki, unnest(player_lines, recursive := true) FROM raw_maps)
SELECT wiki, player, count(*)::BIGINT AS maps, sum(kills)::BIGINT AS kills, sum(deaths)::BIGINT AS deaths,
  sum(assists)::BIGINT AS assists, CASE WHEN sum(deaths) <> 0 THEN sum(kills) / sum(deaths) END AS kd, avg(rating) AS avg_rating
FROM l WHERE player IS NOT NULL GROUP BY wiki, player
