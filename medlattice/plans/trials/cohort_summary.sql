-- uses: labels
SELECT CASE grouping(trial_phase, trial_id) WHEN 0 THEN 'trial' WHEN 1 THEN 'phase' ELSE 'total' END AS grain,
    trial_phase, trial_id,
    count(*) AS participants,
    count(dropout) AS labelled,
    count(*) FILTER (dropout = 1) AS dropouts,
    100 * avg(dropout) AS dropout_rate
FROM participants LEFT JOIN labels USING (participant_id) LEFT JOIN trials USING (trial_id)
GROUP BY ROLLUP (trial_phase, trial_id)
