-- uses: report_months, claim_facts, monthly_trends
WITH grid AS (
    SELECT department, unnest((SELECT list(service_month) FROM report_months)) AS service_month
    FROM (SELECT DISTINCT department FROM claims)
), rates AS (
    SELECT g.department, g.service_month,
        count(claim_id) AS claims,
        100 * avg(is_denied::INT) AS denial_rate,
        100 * sum(payment) / nullif(sum(bill), 0) AS collection_rate
    FROM grid g
    LEFT JOIN claim_facts c ON c.department IS NOT DISTINCT FROM g.department AND c.service_month = g.service_month
    GROUP BY ALL
)
SELECT rates.*,
    overall.denial_rate AS overall_denial_rate,
    rates.denial_rate - lag(rates.denial_rate) OVER (PARTITION BY department ORDER BY service_month) AS denial_change
FROM rates JOIN monthly_trends overall USING (service_month)
