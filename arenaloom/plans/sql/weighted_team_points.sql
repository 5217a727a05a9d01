WITH {warehouse_tables},
pts AS (
  SELECT s.series_winner_team_id AS team_id, s.game_id, count(*)::BIGINT AS series_won,
    COALESCE(sum(t.tournament_weight), 0)::DECIMAL(20, 2) AS points
  FROM match_series s LEFT JOIN tournaments t USING (tournament_id)
  WHERE s.series_winner_team_id IS NOT NULL GROUP BY ALL
)
SELECT *, dense_rank() OVER (PARTITION BY game_id ORDER BY points DESC)::INT AS rank FROM pts
