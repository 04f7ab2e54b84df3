SELECT user_id, count(*) AS total_transactions, count(cents) AS amount_count,
    sum(transaction_amount)::DECIMAL(20, 2) AS total_spend,
    avg(transaction_amount) AS avg_spend,
    coalesce(sqrt(count(cents) * sum(cents * cents) - sum(cents) * sum(cents)) / count(cents) / 100, 0) AS spend_stddev,
    if(total_spend = 0, 0, spend_stddev / avg_spend) AS volatility_index
FROM (SELECT *, (transaction_amount * 100)::HUGEINT AS cents FROM stored_transactions)
WHERE user_id IS NOT NULL
GROUP BY user_id
