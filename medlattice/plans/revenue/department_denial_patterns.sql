-- uses: claim_facts
SELECT department, denial_reason,
    row_number() OVER (PARTITION BY department ORDER BY denied DESC, denial_reason) AS rank_no,
    denied, denied_amount,
    100 * denied / sum(denied) OVER (PARTITION BY department) AS department_share,
    100 * sum(denied) OVER (PARTITION BY denial_reason) / sum(denied) OVER () AS overall_share,
    department_share / overall_share AS lift
FROM (
    SELECT department, denial_reason, count(*) AS denied, sum(allowance) AS denied_amount
    FROM claim_facts
    WHERE is_denied AND denial_reason IS NOT NULL
    GROUP BY department, denial_reason
)
QUALIFY rank_no <= 5
