-- uses: claim_facts
SELECT claim_id, payer_id, department,
    underpaid_by AS shortfall,
    row_number() OVER largest_first AS priority,
    sum(underpaid_by) OVER largest_first AS running_shortfall,
    100 * running_shortfall / sum(underpaid_by) OVER (PARTITION BY payer_id) AS cumulative_share
FROM claim_facts
WHERE underpaid_by > 0
WINDOW largest_first AS (PARTITION BY payer_id ORDER BY underpaid_by DESC, claim_id)
