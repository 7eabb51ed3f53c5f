SELECT claim_id,
    min(claim_id) OVER same_service AS original_claim_id,
    count(*) OVER same_service AS group_size,
    billed_amount,
    coalesce(status = 'Denied' AND denial_reason = 'Duplicate Claim', false) AS denied_as_duplicate,
    coalesce(paid_amount > 0 AND first(paid_amount) OVER (same_service ORDER BY claim_id) > 0, false) AS paid_twice
FROM claims
WHERE patient_id IS NOT NULL AND payer_id IS NOT NULL AND service_date IS NOT NULL AND billed_amount IS NOT NULL
WINDOW same_service AS (PARTITION BY patient_id, payer_id, service_date, billed_amount)
QUALIFY claim_id > original_claim_id
