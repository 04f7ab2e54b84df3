WITH {{uploaded}},
inserted AS (FROM uploaded ANTI JOIN stored_transactions USING (transaction_id))
SELECT file_id, file_name,
    CASE status WHEN 'loaded' THEN 'loaded' WHEN 'wrong_suffix' THEN 'refused' ELSE 'rejected' END AS outcome,
    count(transaction_id) AS rows_inserted,
    outcome = 'rejected' AS copy_left,
    (SELECT count(*) FROM stored_transactions) + (SELECT count(*) FROM inserted) AS table_rows
FROM statuses LEFT JOIN inserted USING (file_id)
GROUP BY file_id, file_name, status
