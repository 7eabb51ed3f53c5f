-- uses: claim_facts
SELECT payer_type,
    count(*) AS claims,
    100 * count(*) / sum(count(*)) OVER () AS claim_share,
    sum(payment) AS paid,
    100 * paid / nullif(sum(paid) OVER (), 0) AS revenue_share
FROM claim_facts
GROUP BY payer_type
