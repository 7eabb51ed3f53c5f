-- uses: monthly_trends
SELECT metric,
    min(service_month) FILTER (value IS NOT NULL) AS start_month,
    max(service_month) FILTER (value IS NOT NULL) AS end_month,
    arg_min(value, service_month) AS start_value,
    arg_max(value, service_month) AS end_value,
    end_value - start_value AS total_change,
    arg_max(value, service_month) FILTER (service_month <= DATE '2025-09-01') AS mature_value,
    mature_value - start_value AS mature_change
FROM monthly_trends, LATERAL (VALUES
    ('collection_rate', collection_rate),
    ('denial_rate', denial_rate),
    ('amount_collected', if(claims > 0, amount_collected::DOUBLE, NULL)),
    ('avg_days_in_ar', avg_days_in_ar)
) AS metrics(metric, value)
GROUP BY metric
