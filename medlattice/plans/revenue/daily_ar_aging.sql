SELECT day::DATE AS report_date, age_bucket,
    count(claim_id) AS waiting_claims,
    coalesce(sum(billed_amount), 0) AS billed
FROM generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY) AS days(day),
    LATERAL (VALUES
        ('0-30 days', day::DATE - 30, day::DATE),
        ('31-60 days', day::DATE - 60, day::DATE - 31),
        ('61-90 days', day::DATE - 90, day::DATE - 61),
        ('91-120 days', day::DATE - 120, day::DATE - 91),
        ('120+ days', DATE '0001-01-01', day::DATE - 121)
    ) AS buckets(age_bucket, first_served, last_served)
LEFT JOIN claims
    ON service_date BETWEEN first_served AND last_served
    AND coalesce(decided_date, if(status = 'Pending', DATE '9999-12-31', NULL)) > day::DATE
GROUP BY day, age_bucket
