WITH {warehouse_tables}
SELECT team_id, team_name, game_id, is_disbanded FROM teams
WHERE team_id NOT IN (SELECT team_id FROM team_rosters WHERE status = 'active')
