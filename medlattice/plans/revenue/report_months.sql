-- The first day of each month of the reporting period.
SELECT start::DATE AS service_month
FROM generate_series(DATE '2024-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) AS months(start)
