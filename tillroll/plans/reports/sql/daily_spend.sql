WITH payments AS (FROM stored_transactions),
{{daily}}
FROM daily
