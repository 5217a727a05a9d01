WITH {warehouse_tables}
SELECT src_seq, game_id, team_name, nickname, role_out, is_staff, is_substitute, join_date, leave_date, status,
  CASE WHEN team_name IS NULL THEN 'none' WHEN nickname IS NULL THEN 'team'
       WHEN is_staff OR join_date IS NULL THEN 'player' ELSE 'roster' END AS stage
FROM sq_flags
