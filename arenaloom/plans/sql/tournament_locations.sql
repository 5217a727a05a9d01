SELECT src_seq,
  NULLIF(map_extract_value(locations, 'region1'), '') AS region,
  CASE WHEN NULLIF(map_extract_value(locations, 'city1'), '') IS NOT NULL AND NULLIF(map_extract_value(locations, 'country1'), '') IS NOT NULL
       THEN map_extract_value(locations, 'city1') || ', ' || map_extract_value(locations, 'country1')
       ELSE COALESCE(NULLIF(map_extract_value(locations, 'country1'), ''), NULLIF(map_extract_value(locations, 'city1'), ''),
                     NULLIF(map_extract_value(locations, 'region1'), '')) END AS location
FROM raw_tournaments
