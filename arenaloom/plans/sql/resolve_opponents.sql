WITH {warehouse_tables}
SELECT f.src_seq, t1.team_id AS team1_id, t2.team_id AS team2_id
FROM fm_names f
LEFT JOIN teams t1 ON t1.game_id = f.game_id AND t1.team_name = f.name_1
LEFT JOIN teams t2 ON t2.game_id = f.game_id AND t2.team_name = f.name_2
