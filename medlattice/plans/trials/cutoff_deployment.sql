-- uses: scored_participants, threshold_sweep
SELECT participant_id, dropout, probability, cutoff_percent,
    (probability >= cutoff_percent / 100)::INT AS prediction,
    CASE WHEN probability < 0.15 THEN 'Low' WHEN probability < cutoff_percent / 100 THEN 'Moderate' ELSE 'High' END
        AS risk_bucket,
    s.risk_bucket AS previous_bucket
FROM (
    SELECT *, (SELECT coalesce(max(cutoff_percent), 30) FROM threshold_sweep WHERE is_chosen) AS cutoff_percent
    FROM scored_participants
) s
