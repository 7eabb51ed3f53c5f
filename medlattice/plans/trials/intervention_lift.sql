-- uses: labels
SELECT if(grouping(trial_id) = 0, 'trial', 'total') AS grain,
    trial_id,
    count(*) FILTER (retention_arm = 'intervention') AS intervention_size,
    count(*) FILTER (retention_arm = 'control') AS control_size,
    100 * avg(1 - dropout) FILTER (retention_arm = 'intervention') AS intervention_retention,
    100 * avg(1 - dropout) FILTER (retention_arm = 'control') AS control_retention,
    intervention_retention - control_retention AS lift_points
FROM participants JOIN labels USING (participant_id)
WHERE retention_arm IN ('intervention', 'control')
GROUP BY ROLLUP (trial_id)
