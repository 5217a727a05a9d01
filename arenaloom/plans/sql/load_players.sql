WITH {warehouse_tables}
SELECT ('0x' || substr(md5(player_nickname || chr(31) || game_id), 1, 15))::BIGINT AS player_id, player_nickname, birth_date,
  nationality, status, curr_role, type, game_id
FROM p_load
