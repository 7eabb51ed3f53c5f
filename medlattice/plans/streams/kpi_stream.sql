-- uses: claim_facts
SELECT service_month,
    count(*) AS claims,
    sum(bill) AS billed,
    sum(payment) AS amount_collected,
    sum(underpaid_by) AS underpayment,
    100 * amount_collected / nullif(billed, 0) AS collection_rate,
    100 * avg(is_denied::INT) AS denial_rate,
    avg(days_in_ar) AS avg_days_in_ar
FROM claim_facts
GROUP BY service_month
