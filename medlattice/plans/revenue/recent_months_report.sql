-- uses: monthly_trends
SELECT service_month,
    strftime(service_month, '%b %Y') AS month_label,
    printf('%.1f%%', collection_rate) AS collection_rate,
    printf('$%.1fM', amount_collected / 1e6) AS amount_collected,
    printf('%.1f%%', denial_rate) AS denial_rate,
    trunc(avg_days_in_ar)::BIGINT || ' days' AS days_in_ar
FROM monthly_trends
WHERE service_month >= DATE '2025-07-01'
