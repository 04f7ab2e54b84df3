WITH {{arrivals}},
payments AS (SELECT *, 1 AS edition FROM merged),
{{profiles}}
SELECT * EXCLUDE (edition) FROM profiles
