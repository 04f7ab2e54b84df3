WITH answers AS ({{summary_answers}}),
outcomes AS (
    SELECT asked.*, CASE
        WHEN endpoint = 'summary' THEN status
        WHEN endpoint = 'risk-profile' AND asked.user_id IN (SELECT user_id FROM stored_transactions) THEN 'ok'
        WHEN endpoint IN ('spend-trend', 'dashboard')
            AND asked.user_id IN (SELECT user_id FROM stored_transactions WHERE transaction_time IS NOT NULL) THEN 'ok'
        ELSE 'not_found'
        END AS outcome
    FROM (SELECT *, count(*) AS copies FROM lookup_requests GROUP BY ALL) AS asked LEFT JOIN answers USING (request_id)
)
SELECT requested_at::DATE AS request_date, endpoint, count(*) AS requests,
    count(*) FILTER (outcome = 'ok') AS ok,
    count(*) FILTER (outcome = 'not_found') AS not_found,
    count(*) FILTER (outcome = 'bad_request') AS bad_request,
    sum(copies - 1)::BIGINT AS retries
FROM outcomes GROUP BY request_date, endpoint
