WITH payments AS (SELECT *, 1 AS edition FROM stored_transactions),
{{profiles}}
SELECT request_id, user_id, if(edition IS NULL, 'not_found', 'ok') AS status, profiles.* EXCLUDE (edition, user_id)
FROM (SELECT DISTINCT * FROM lookup_requests WHERE endpoint = 'risk-profile') LEFT JOIN profiles USING (user_id)
