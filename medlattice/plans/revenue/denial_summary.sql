-- uses: claim_facts
SELECT count(*) AS denied,
    coalesce(sum(allowance), 0) AS denied_amount,
    avg(allowance) AS avg_denied_amount,
    count(*) FILTER (appeal_outcome IN ('Won', 'Lost')) AS appealed,
    count(*) FILTER (appeal_outcome = 'Won') AS appeals_won,
    100 * appeals_won / nullif(denied, 0) AS appeal_success_rate
FROM claim_facts
WHERE is_denied
