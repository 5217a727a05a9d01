WITH {warehouse_tables}
SELECT * FROM tr_bounds
