-- uses: claim_ledger_upsert
SELECT date_trunc('month', service_date)::DATE AS service_month,
    payer_type,
    count(*) FILTER (is_before) AS claims_before,
    count(*) FILTER (NOT is_before) AS claims_after,
    count(*) FILTER (is_before AND status = 'Denied') AS denied_before,
    count(*) FILTER (NOT is_before AND status = 'Denied') AS denied_after,
    coalesce(sum(billed_amount) FILTER (is_before), 0) AS billed_before,
    coalesce(sum(billed_amount) FILTER (NOT is_before), 0) AS billed_after,
    coalesce(sum(paid_amount) FILTER (is_before), 0) AS paid_before,
    coalesce(sum(paid_amount) FILTER (NOT is_before), 0) AS paid_after,
    paid_after - paid_before AS paid_change
FROM (SELECT true AS is_before, * FROM claims UNION ALL BY NAME SELECT false AS is_before, * FROM claim_ledger_upsert)
GROUP BY service_month, payer_type
