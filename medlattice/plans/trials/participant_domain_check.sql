-- uses: raw_values
SELECT participant_id, trial_id,
    coalesce(string_agg(input_name, ',' ORDER BY input_name) FILTER (is_outside), '') AS violations,
    count(*) FILTER (is_outside) AS violation_count,
    violation_count = 0 AS is_valid
FROM raw_values
GROUP BY participant_id, trial_id
