-- uses: scored_participants
SELECT date_trunc('month', recorded_on)::DATE AS outcome_month,
    count(*) FILTER (is_tp) AS tp,
    count(*) FILTER (is_fp) AS fp,
    count(*) FILTER (is_fn) AS fn,
    count(*) FILTER (is_tn) AS tn,
    100 * tp / nullif(tp + fn, 0) AS recall,
    100 * (tp + tn) / count(*) AS accuracy
FROM scored_participants
WHERE dropout IS NOT NULL
GROUP BY outcome_month
