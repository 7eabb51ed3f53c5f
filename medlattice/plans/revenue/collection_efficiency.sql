-- uses: claim_facts
SELECT c.payer_id, payer_name,
    sum(bill) AS billed,
    sum(allowance) AS allowed,
    sum(payment) AS paid,
    allowed - paid AS recovery_gap,
    100 * allowed / nullif(billed, 0) AS allowed_rate,
    100 * paid / nullif(allowed, 0) AS net_collection_rate,
    row_number() OVER (ORDER BY round(net_collection_rate, 6) NULLS LAST, c.payer_id NULLS LAST) AS rank_no
FROM claim_facts c LEFT JOIN payers p ON c.payer_id = p.payer_id
GROUP BY c.payer_id, payer_name
