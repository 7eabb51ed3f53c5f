-- uses: claim_deadlines
SELECT claim_id, payer_id, department, billed_amount,
    DATE '2025-12-31' - service_date AS age_days,
    day90, due_date,
    due_date < DATE '2025-12-31' AS is_overdue
FROM claim_deadlines
WHERE status = 'Pending' AND age_days >= 90
