-- uses: claim_facts
SELECT *,
    row_number() OVER (ORDER BY denied DESC, denial_reason) AS count_rank,
    row_number() OVER (ORDER BY denied_amount DESC, denial_reason) AS amount_rank,
    100 * denied / sum(denied) OVER () AS denial_share,
    100 * sum(denied) OVER (ORDER BY denied DESC, denial_reason) / sum(denied) OVER () AS cumulative_share
FROM (
    SELECT denial_reason, count(*) AS denied, sum(allowance) AS denied_amount
    FROM claim_facts
    WHERE is_denied AND denial_reason IS NOT NULL
    GROUP BY denial_reason
)
