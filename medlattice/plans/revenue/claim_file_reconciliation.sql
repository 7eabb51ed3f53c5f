-- uses: judged_lines, claim_file_load
SELECT file_name,
    count(*) AS line_count,
    count(*) FILTER (verdict = 'skipped') AS skipped,
    count(*) FILTER (verdict = 'malformed') AS malformed,
    count(*) FILTER (verdict = 'no_claim_id') AS no_claim_id,
    count(*) FILTER (verdict = 'bad_value') AS bad_value,
    count(*) FILTER (verdict = 'good' AND claim_id IS NULL) AS superseded,
    count(claim_id) AS loaded,
    coalesce(sum(billed_amount), 0) AS loaded_billed
FROM judged_lines LEFT JOIN claim_file_load USING (line_id)
GROUP BY file_name
