-- OEE with the totals that the live table keeps.
-- uses: oee_daily
SELECT * EXCLUDE (total_qty_planned, total_passed) FROM oee_daily
