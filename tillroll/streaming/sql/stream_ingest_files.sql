WITH {{uploaded}}
SELECT * EXCLUDE (file_id) FROM uploaded
