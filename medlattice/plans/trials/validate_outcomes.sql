-- uses: scored_participants
SELECT trial_phase,
    count(*) AS participants,
    count(*) - count(dropout) AS awaiting,
    count(*) FILTER (is_tp) AS tp,
    count(*) FILTER (is_fp) AS fp,
    count(*) FILTER (is_fn) AS fn,
    count(*) FILTER (is_tn) AS tn,
    100 * tp / nullif(tp + fn, 0) AS recall,
    100 * tp / nullif(tp + fp, 0) AS precision_rate,
    100 * (tp + tn) / nullif(count(dropout), 0) AS accuracy
FROM scored_participants
GROUP BY trial_phase
