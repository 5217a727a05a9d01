WITH {warehouse_tables}
SELECT src_seq, player_nickname, game_id, birth_date, nationality, status, curr_role, type FROM p_norm
WHERE player_nickname IS NOT NULL
