WITH payments AS (SELECT *, 1 AS edition FROM stored_transactions),
{{profiles}}
SELECT * EXCLUDE (edition) FROM profiles
