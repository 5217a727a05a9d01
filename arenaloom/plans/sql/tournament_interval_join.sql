WITH {warehouse_tables},
hits AS (
  SELECT f.src_seq, arg_max(t.tournament_id, t.start_date) AS tournament_id
  FROM fm f JOIN tournaments t ON t.game_id = f.game_id AND t.tournament_name = f.label
  WHERE t.start_date <= f.series_day AND f.series_day <= t.end_date GROUP BY f.src_seq
)
SELECT f.src_seq, h.tournament_id FROM fm f LEFT JOIN hits h USING (src_seq) WHERE f.label IS NOT NULL
