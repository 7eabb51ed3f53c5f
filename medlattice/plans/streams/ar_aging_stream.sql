-- uses: claim_ledger_upsert
SELECT payer_type,
    CASE
        WHEN days_in_ar <= 30 THEN '0-30 days'
        WHEN days_in_ar <= 60 THEN '31-60 days'
        WHEN days_in_ar <= 90 THEN '61-90 days'
        WHEN days_in_ar <= 120 THEN '91-120 days'
        WHEN days_in_ar > 120 THEN '120+ days'
        ELSE 'Unknown'
    END AS age_bucket,
    count(*) AS open_claims,
    sum(coalesce(billed_amount, 0) - coalesce(paid_amount, 0)) AS balance
FROM claim_ledger_upsert
WHERE status IS DISTINCT FROM 'Paid' OR coalesce(paid_amount, 0) < coalesce(allowed_amount, 0)
GROUP BY payer_type, age_bucket
