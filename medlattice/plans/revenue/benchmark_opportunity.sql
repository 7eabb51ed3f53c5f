-- uses: claim_facts
SELECT if(grouping(payer_type) = 0, 'payer_type', 'total') AS grain,
    payer_type,
    sum(bill) AS billed,
    sum(allowance) AS allowed,
    sum(payment) AS paid,
    100 * paid / nullif(billed, 0) AS collection_rate,
    100 * avg(is_denied::INT) AS denial_rate,
    if(payer_type = 'Self-Pay', 12, 7) AS denial_target,
    if(collection_rate >= 65, 0, greatest(0.65::DOUBLE * billed - paid, 0)) AS collection_gain,
    if(denial_rate > denial_target, greatest(allowed * (denial_rate - denial_target) / 100, 0), 0) AS denial_gain
FROM claim_facts
GROUP BY ROLLUP (payer_type)
