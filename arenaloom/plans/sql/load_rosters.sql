WITH {warehouse_tables}
SELECT * FROM team_rosters
