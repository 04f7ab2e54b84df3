WITH {{uploaded}}
FROM uploaded ANTI JOIN stored_transactions USING (transaction_id)
