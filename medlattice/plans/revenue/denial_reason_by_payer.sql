SELECT denial_reason,
    count(*) FILTER (payer_type = 'Commercial') AS commercial,
    count(*) FILTER (payer_type = 'Medicare') AS medicare,
    count(*) FILTER (payer_type = 'Medicaid') AS medicaid,
    count(*) FILTER (payer_type = 'Self-Pay') AS self_pay,
    count(*) - commercial - medicare - medicaid - self_pay AS other_payers,
    count(*) AS denied
FROM claims
WHERE status = 'Denied'
GROUP BY denial_reason
