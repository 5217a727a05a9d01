WITH {warehouse_tables}
SELECT src_seq, game_id, tournament_weight FROM tr_weighted
