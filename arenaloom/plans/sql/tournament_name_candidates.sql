WITH {warehouse_tables}
SELECT label, rank, candidate FROM label_candidates
