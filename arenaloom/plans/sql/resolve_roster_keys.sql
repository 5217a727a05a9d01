WITH {warehouse_tables}
SELECT src_seq, team_id, player_id, join_date FROM roster_rows
