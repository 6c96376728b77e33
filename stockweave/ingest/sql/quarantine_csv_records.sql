-- uses: checked_records
SELECT record_id, feed, record_text, problem, refused FROM checked_records WHERE problem IS NOT NULL
