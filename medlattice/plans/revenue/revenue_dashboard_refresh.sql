-- uses: claim_facts
SELECT page, item,
    count(*) AS claims,
    count(DISTINCT encounter_id) AS encounters,
    sum(bill) AS billed,
    sum(allowance) AS allowed,
    sum(payment) AS paid,
    100 * paid / nullif(billed, 0) AS collection_rate,
    100 * avg(is_denied::INT) AS denial_rate,
    avg(days_in_ar) AS avg_days_in_ar
FROM (
    SELECT 'overview' AS page, 'All' AS item, * FROM claim_facts
    UNION ALL SELECT 'departments', department, * FROM claim_facts
    UNION ALL SELECT 'payers', payer_type, * FROM claim_facts
    UNION ALL SELECT 'denials', denial_reason, * FROM claim_facts WHERE is_denied
    UNION ALL SELECT 'collections', strftime(service_date, '%Y-%m'), * FROM claim_facts
    UNION ALL SELECT 'ar_aging', age_label, * FROM claim_facts WHERE is_open
)
GROUP BY page, item
