-- uses: claim_facts
SELECT CASE grouping(department, service_line) WHEN 0 THEN 'service_line' WHEN 1 THEN 'department' ELSE 'total' END
        AS grain,
    department, service_line,
    count(*) AS claims,
    sum(bill) AS billed,
    sum(payment) AS paid,
    100 * paid / nullif(billed, 0) AS collection_rate,
    100 * avg(is_denied::INT) AS denial_rate,
    collection_rate < 65 AS below_benchmark
FROM claim_facts
GROUP BY ROLLUP (department, service_line)
