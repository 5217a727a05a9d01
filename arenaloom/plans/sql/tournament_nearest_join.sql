WITH {warehouse_tables},
hits AS (
  SELECT src_seq, tournament_id FROM (
    SELECT f.src_seq, t.tournament_id,
      row_number() OVER (PARTITION BY f.src_seq ORDER BY abs(f.series_day - t.start_date), t.start_date) AS rn
    FROM fm f JOIN tournaments t ON t.game_id = f.game_id AND t.tournament_name = f.label
    WHERE t.start_date IS NOT NULL
  ) WHERE rn = 1
)
SELECT f.src_seq, h.tournament_id FROM fm f LEFT JOIN hits h USING (src_seq) WHERE f.label IS NOT NULL
