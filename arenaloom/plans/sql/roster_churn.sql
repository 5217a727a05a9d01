WITH {warehouse_tables}
SELECT team_id, date_trunc('month', join_date)::DATE AS month, count(*)::BIGINT AS joins,
  count(*) FILTER (WHERE is_substitute)::BIGINT AS substitutes
FROM team_rosters GROUP BY ALL
