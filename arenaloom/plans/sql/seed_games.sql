SELECT game_id, arg_min(game_name, game_order) AS game_name FROM game_config WHERE NULLIF(game_name, '') IS NOT NULL GROUP BY game_id
