WITH {warehouse_tables}
SELECT * FROM tournaments
