WITH {{uploaded}}
FROM stored_transactions
UNION ALL SELECT * EXCLUDE (file_id) FROM uploaded ANTI JOIN stored_transactions USING (transaction_id)
