-- uses: claim_facts
SELECT department,
    count(*) AS claims,
    count(*) FILTER (is_denied) AS denied,
    100 * denied / count(*) AS denial_rate,
    denial_rate - (SELECT 100 * avg(is_denied::INT) FROM claim_facts) AS gap_points,
    row_number() OVER (ORDER BY denial_rate DESC, department NULLS LAST) AS rank_no
FROM claim_facts
GROUP BY department
