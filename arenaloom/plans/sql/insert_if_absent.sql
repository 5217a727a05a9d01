WITH target(game_id, game_name) AS (VALUES ('cs2', 'CS old name'), ('lol', 'League')),
incoming AS (SELECT game_id, arg_min(game_name, game_order) AS game_name FROM game_config WHERE NULLIF(game_name, '') IS NOT NULL GROUP BY game_id)
SELECT * FROM target
UNION ALL SELECT * FROM incoming WHERE game_id NOT IN (SELECT game_id FROM target)
