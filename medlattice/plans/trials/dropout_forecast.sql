-- uses: scored_participants
SELECT trial_id, trial_phase,
    count(*) AS participants,
    count(*) FILTER (risk_bucket = 'Low') AS low_risk,
    count(*) FILTER (risk_bucket = 'Moderate') AS moderate_risk,
    count(*) FILTER (risk_bucket = 'High') AS high_risk,
    sum(probability) AS expected_dropouts,
    100 * avg(probability) AS forecast_rate,
    ceil(count(*) / nullif(1 - avg(probability), 0))::BIGINT - count(*) AS extra_recruits
FROM scored_participants
GROUP BY trial_id, trial_phase
