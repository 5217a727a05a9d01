WITH {warehouse_tables}
SELECT src_seq, game_id, match2id, series_ts FROM fm
