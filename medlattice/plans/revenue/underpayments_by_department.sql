-- uses: claim_facts
SELECT *,
    row_number() OVER largest_first AS rank_no,
    100 * underpayment / sum(underpayment) OVER () AS underpayment_share,
    100 * sum(underpayment) OVER largest_first / sum(underpayment) OVER () AS cumulative_share
FROM (
    SELECT department, count(*) AS underpaid_claims, sum(underpaid_by) AS underpayment
    FROM claim_facts
    WHERE underpaid_by > 0
    GROUP BY department
)
WINDOW largest_first AS (ORDER BY underpayment DESC, department NULLS LAST)
