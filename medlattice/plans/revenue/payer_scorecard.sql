-- uses: claim_facts
SELECT payer_type,
    count(*) AS claims,
    sum(bill) AS billed,
    sum(payment) AS paid,
    100 * paid / nullif(billed, 0) AS collection_rate,
    100 * count(*) FILTER (is_denied) / count(*) AS denial_rate,
    avg(days_in_ar) AS avg_days_in_ar,
    format('{:,}', count(*)) AS claims_text,
    printf('$%.1fM', billed / 1e6) AS billed_text,
    printf('$%.1fM', paid / 1e6) AS paid_text,
    printf('%.1f%%', collection_rate) AS collection_rate_text,
    printf('%.1f%%', denial_rate) AS denial_rate_text,
    trunc(avg_days_in_ar)::BIGINT::VARCHAR AS days_text
FROM claim_facts
GROUP BY payer_type
