-- uses: claim_facts
SELECT *,
    100 * denied / claims AS denial_rate,
    100 * sum(denied) OVER same_type / sum(claims) OVER same_type AS type_denial_rate,
    row_number() OVER (same_type ORDER BY denial_rate DESC, payer_id NULLS LAST) AS rank_no
FROM (
    SELECT c.payer_id, payer_name, p.payer_type, count(*) AS claims, count(*) FILTER (is_denied) AS denied
    FROM claim_facts c LEFT JOIN payers p ON c.payer_id = p.payer_id
    GROUP BY ALL
)
WINDOW same_type AS (PARTITION BY payer_type)
