WITH {warehouse_tables}
SELECT * FROM match_series
