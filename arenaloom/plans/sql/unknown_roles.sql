WITH {warehouse_tables}
SELECT DISTINCT curr_role FROM players
WHERE curr_role IS NOT NULL AND trim(curr_role) <> ''
  AND lower(trim(curr_role)) NOT IN ('igl', 'in-game leader', 'rifler', 'awp', 'lurker', 'coach', 'entry fragger', 'support')
