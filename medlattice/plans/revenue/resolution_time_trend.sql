SELECT date_trunc('month', decided_date)::DATE AS decision_month,
    payer_type,
    count(*) AS claims,
    avg(decided_date - service_date) AS mean_days,
    quantile_cont(decided_date - service_date, 0.5) AS median_days,
    quantile_cont(decided_date - service_date, 0.9) AS p90_days
FROM claims
WHERE status IN ('Paid', 'Denied') AND year(service_date) IN (2024, 2025) AND decided_date >= service_date
GROUP BY ALL
