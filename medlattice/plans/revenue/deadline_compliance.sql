-- uses: claim_deadlines
SELECT payer_id,
    count(*) AS reached_90,
    count(*) FILTER (decided_date <= due_date) AS on_time,
    count(*) FILTER (decided_date > due_date) AS decided_late,
    count(*) FILTER (decided_date IS NULL) AS still_pending,
    100 * on_time / reached_90 AS compliance_rate
FROM claim_deadlines
WHERE due_date < DATE '2025-12-31' AND (decided_date > day90 OR decided_date IS NULL AND status = 'Pending')
GROUP BY payer_id
