WITH {{line_texts}}
SELECT line_id, file_id, malformed, key_text, user_text, product_text, time_text, amount_text FROM texts
