-- uses: claim_facts
WITH denials AS (
    SELECT *,
        count(*) FILTER (appeal_outcome IN ('Won', 'Lost')) OVER alike AS similar_appeals,
        count(*) FILTER (appeal_outcome = 'Won') OVER alike AS won
    FROM claim_facts
    WHERE is_denied
    WINDOW alike AS (PARTITION BY denial_reason, payer_type)
)
SELECT claim_id, denial_reason, payer_type,
    greatest(allowance - payment, 0) AS at_stake,
    similar_appeals,
    100 * won / nullif(similar_appeals, 0) AS win_rate,
    at_stake * win_rate / 100 AS expected_recovery,
    row_number() OVER (ORDER BY round(expected_recovery, 6) DESC NULLS LAST, claim_id) AS priority
FROM denials
WHERE days_in_ar > 120 AND appeal_outcome IS NULL
