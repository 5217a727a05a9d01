SELECT src_seq,
  COALESCE(NULLIF(CASE
      WHEN map_contains(locations, 'country') THEN map_extract_value(locations, 'country')
      WHEN map_contains(locations, 'country1') THEN map_extract_value(locations, 'country1')
      WHEN map_contains(locations, 'city1') THEN map_extract_value(locations, 'city1')
      WHEN map_contains(locations, 'region1') THEN map_extract_value(locations, 'region1') END, ''),
    NULLIF(region, '')) AS location
FROM raw_teams
