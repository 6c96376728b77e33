-- uses: rolling_days_of_cover
SELECT * EXCLUDE (snapshot_date) FROM rolling_days_of_cover WHERE snapshot_date = DATE '2026-04-14'
