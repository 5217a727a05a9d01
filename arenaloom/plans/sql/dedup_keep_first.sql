WITH {warehouse_tables}
SELECT game_id, match2id, min(src_seq) AS src_seq FROM normalized_matches WHERE reject_reason IS NULL GROUP BY game_id, match2id
