-- uses: report_months, claim_facts
SELECT service_month,
    count(claim_id) AS claims,
    coalesce(sum(payment), 0) AS amount_collected,
    coalesce(sum(underpaid_by), 0) AS underpayment,
    100 * sum(payment) / nullif(sum(bill), 0) AS collection_rate,
    100 * sum(is_denied::INT) / count(claim_id) AS denial_rate,
    avg(days_in_ar) AS avg_days_in_ar
FROM report_months LEFT JOIN claim_facts USING (service_month)
GROUP BY service_month
