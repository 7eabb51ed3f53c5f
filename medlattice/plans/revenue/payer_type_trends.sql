-- uses: report_months, claim_facts
WITH calendar AS (
    SELECT payer_type, unnest((SELECT list(service_month) FROM report_months)) AS service_month
    FROM (SELECT DISTINCT payer_type FROM claim_facts SEMI JOIN report_months USING (service_month))
)
SELECT c.payer_type, c.service_month,
    count(claim_id) AS claims,
    coalesce(sum(payment), 0) AS amount_collected,
    coalesce(sum(underpaid_by), 0) AS underpayment,
    100 * sum(payment) / nullif(sum(bill), 0) AS collection_rate,
    100 * sum(is_denied::INT) / count(claim_id) AS denial_rate,
    avg(days_in_ar) AS avg_days_in_ar
FROM calendar c
LEFT JOIN claim_facts f ON f.service_month = c.service_month AND f.payer_type IS NOT DISTINCT FROM c.payer_type
GROUP BY c.payer_type, c.service_month
