-- uses: report_months, claim_facts
SELECT service_month,
    DATE '2025-12-31' - last_day(service_month) AS days_since_end,
    days_since_end < 90 AS is_immature,
    count(claim_id) AS claims,
    count(*) FILTER (status = 'Pending') AS pending,
    100 * count(*) FILTER (decided_date - service_date BETWEEN 0 AND 30) / nullif(claims, 0) AS decided_within_30,
    100 * count(*) FILTER (decided_date - service_date BETWEEN 0 AND 60) / nullif(claims, 0) AS decided_within_60,
    100 * count(*) FILTER (decided_date - service_date BETWEEN 0 AND 90) / nullif(claims, 0) AS decided_within_90
FROM report_months LEFT JOIN claim_facts USING (service_month)
GROUP BY service_month
