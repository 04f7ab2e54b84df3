SELECT refund.transaction_id AS refund_id, refund.user_id, refund.transaction_amount AS refund_amount,
    purchase.transaction_id AS purchase_id, purchase.transaction_time AS purchase_time
FROM stored_transactions AS refund
LEFT JOIN stored_transactions AS purchase
    ON purchase.user_id = refund.user_id AND purchase.product_id = refund.product_id
    AND purchase.transaction_amount = -refund.transaction_amount
    AND purchase.transaction_time <= refund.transaction_time
WHERE refund.transaction_amount < 0
QUALIFY row_number() OVER (PARTITION BY refund_id ORDER BY purchase_time DESC, purchase_id) = 1
