WITH {warehouse_tables},
{placements}
SELECT p.team_id, t.game_id, year(t.start_date) AS year, p.earnings_currency AS currency,
  count(*) AS placements, sum(p.earnings) AS earnings, min(p.numeric_placement_lower) AS best_placement
FROM placements p JOIN tournaments t ON t.tournament_id = p.tournament_id
GROUP BY ALL
