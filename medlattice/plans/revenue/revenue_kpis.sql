-- uses: claim_facts
SELECT count(DISTINCT encounter_id) AS encounters,
    count(*) AS claims,
    sum(bill) AS billed,
    sum(allowance) AS allowed,
    sum(payment) AS paid,
    paid AS net_revenue,
    100 * paid / nullif(billed, 0) AS collection_rate,
    100 * avg(is_denied::INT) AS denial_rate,
    sum(underpaid_by) AS underpayment,
    avg(days_in_ar) AS avg_days_in_ar
FROM claim_facts
