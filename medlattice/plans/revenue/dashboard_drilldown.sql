-- uses: claim_facts
SELECT grouping(department) = 0 AS by_department,
    grouping(payer_type) = 0 AS by_payer_type,
    grouping(service_month) = 0 AS by_month,
    department, payer_type, service_month,
    count(*) AS claims,
    count(DISTINCT encounter_id) AS encounters,
    sum(bill) AS billed,
    sum(payment) AS paid,
    100 * paid / nullif(billed, 0) AS collection_rate,
    100 * avg(is_denied::INT) AS denial_rate
FROM claim_facts
GROUP BY CUBE (department, payer_type, service_month)
