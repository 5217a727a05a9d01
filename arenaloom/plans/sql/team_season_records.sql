WITH {warehouse_tables},
ap AS (
  SELECT team1_id AS team_id, series_date, series_winner_team_id, is_forfeit FROM match_series
  UNION ALL SELECT team2_id, series_date, series_winner_team_id, is_forfeit FROM match_series
),
agg AS (
  SELECT team_id, year(series_date)::INT AS season, count(*)::BIGINT AS played,
    count(*) FILTER (WHERE series_winner_team_id = team_id)::BIGINT AS won,
    count(*) FILTER (WHERE series_winner_team_id IS NOT NULL AND series_winner_team_id <> team_id)::BIGINT AS lost,
    count(*) FILTER (WHERE is_forfeit)::BIGINT AS forfeits
  FROM ap GROUP BY ALL
)
SELECT *, CASE WHEN won + lost > 0 THEN won / (won + lost) END AS win_rate FROM agg
