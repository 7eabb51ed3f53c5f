-- uses: raw_values
SELECT trial_id, input_name,
    count(*) AS participants,
    count(*) FILTER (is_missing) AS missing,
    100 * missing / count(*) AS missing_rate,
    count(*) FILTER (is_outside) AS out_of_limits,
    count(value) FILTER (input_name = 'age' AND is_outside OR input_name LIKE 'visit2%' AND visit1_values = 0)
        AS repaired
FROM (
    SELECT *, count(value) FILTER (input_name LIKE 'visit1%') OVER (PARTITION BY participant_id) AS visit1_values
    FROM raw_values
)
GROUP BY trial_id, input_name
