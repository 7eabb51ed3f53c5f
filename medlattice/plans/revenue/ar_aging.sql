-- uses: claim_facts
SELECT bucket_no, age_bucket,
    count(claim_id) AS open_claims,
    coalesce(sum(bill - payment), 0) AS balance,
    coalesce(sum(allowance - payment), 0) AS allowed_balance,
    sum(balance) OVER () AS total_ar,
    100 * balance / nullif(total_ar, 0) AS balance_share
FROM (
    VALUES (1, '0-30 days'), (2, '31-60 days'), (3, '61-90 days'), (4, '91-120 days'), (5, '120+ days'), (6, 'Unknown')
) AS buckets(bucket_no, age_bucket)
LEFT JOIN claim_facts ON is_open AND coalesce(age_label, 'Unknown') = age_bucket
GROUP BY bucket_no, age_bucket
