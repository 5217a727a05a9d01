WITH {warehouse_tables}
SELECT src_seq, game_id, start_date, end_date FROM tr_elig
