-- Each claim with null amounts as 0 and the terms that the reports share.
SELECT *,
    coalesce(billed_amount, 0) AS bill,
    coalesce(allowed_amount, 0) AS allowance,
    coalesce(paid_amount, 0) AS payment,
    status IS NOT DISTINCT FROM 'Denied' AS is_denied,
    status IS DISTINCT FROM 'Paid' OR payment < allowance AS is_open,
    CASE WHEN status = 'Paid' AND payment < allowance THEN allowance - payment ELSE 0 END AS underpaid_by,
    date_trunc('month', service_date)::DATE AS service_month,
    CASE
        WHEN days_in_ar <= 30 THEN '0-30 days'
        WHEN days_in_ar <= 60 THEN '31-60 days'
        WHEN days_in_ar <= 90 THEN '61-90 days'
        WHEN days_in_ar <= 120 THEN '91-120 days'
        WHEN days_in_ar > 120 THEN '120+ days'
    END AS age_label
FROM claims
