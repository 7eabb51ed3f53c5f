-- uses: claim_facts
SELECT if(grouping(department) = 0, 'department', 'total') AS grain,
    department,
    count(*) AS denied,
    count(denial_reason) AS with_reason,
    count(*) FILTER (is_preventable) AS preventable,
    coalesce(sum(allowance) FILTER (is_preventable), 0) AS preventable_amount,
    100 * preventable / nullif(with_reason, 0) AS preventable_share
FROM (
    SELECT *, denial_reason IN ('Incomplete Documentation', 'Missing Pre-Authorization', 'Timely Filing')
        AS is_preventable
    FROM claim_facts
    WHERE is_denied
)
GROUP BY ROLLUP (department)
