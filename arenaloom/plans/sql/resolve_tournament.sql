WITH {warehouse_tables}
SELECT f.src_seq, pb.tournament_id, pb.matched_by, pb.candidate_rank
FROM fm f LEFT JOIN probe_best pb ON pb.game_id = f.game_id AND pb.label = f.label AND pb.series_day = f.series_day
