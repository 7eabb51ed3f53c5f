-- uses: claim_facts
WITH sides AS (
    SELECT payer_id, service_date < renegotiated_on AS is_before,
        count(*) AS claims,
        100 * sum(allowance) / nullif(sum(bill), 0) AS allowed_rate,
        100 * sum(payment) / nullif(sum(bill), 0) AS collection_rate,
        100 * avg(is_denied::INT) AS denial_rate
    FROM claim_facts JOIN payers USING (payer_id)
    WHERE status IN ('Paid', 'Denied')
    GROUP BY ALL
)
SELECT p.payer_id, renegotiated_on,
    coalesce(b.claims, 0) AS claims_before, coalesce(a.claims, 0) AS claims_after,
    b.allowed_rate AS allowed_rate_before, a.allowed_rate AS allowed_rate_after,
    b.collection_rate AS collection_rate_before, a.collection_rate AS collection_rate_after,
    b.denial_rate AS denial_rate_before, a.denial_rate AS denial_rate_after,
    a.collection_rate - b.collection_rate AS collection_change
FROM payers p
LEFT JOIN sides b ON b.payer_id = p.payer_id AND b.is_before
LEFT JOIN sides a ON a.payer_id = p.payer_id AND NOT a.is_before
WHERE renegotiated_on IS NOT NULL
