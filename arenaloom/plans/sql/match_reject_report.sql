WITH {warehouse_tables},
firsts AS (SELECT game_id, match2id, min(src_seq) AS src_seq FROM normalized_matches WHERE reject_reason IS NULL GROUP BY ALL)
SELECT n.game_id, COALESCE(n.reject_reason, CASE WHEN f.src_seq IS NOT NULL THEN 'accepted' ELSE 'duplicate' END) AS outcome,
  count(*)::BIGINT AS rows
FROM normalized_matches n LEFT JOIN firsts f ON f.src_seq = n.src_seq AND n.reject_reason IS NULL
GROUP BY ALL
