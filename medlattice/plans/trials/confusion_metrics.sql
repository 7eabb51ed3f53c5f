-- uses: scored_participants
SELECT CASE grouping(sex, race) WHEN 1 THEN 'sex' WHEN 2 THEN 'race' ELSE 'total' END AS grain,
    coalesce(sex, race) AS segment,
    count(*) FILTER (is_tp) AS tp,
    count(*) FILTER (is_fp) AS fp,
    count(*) FILTER (is_fn) AS fn,
    count(*) FILTER (is_tn) AS tn,
    100 * tp / nullif(tp + fn, 0) AS recall,
    100 * tp / nullif(tp + fp, 0) AS precision_rate,
    100 * (tp + tn) / nullif(count(*), 0) AS accuracy,
    200 * tp / nullif(2 * tp + fp + fn, 0) AS f1
FROM scored_participants
WHERE dropout IS NOT NULL
GROUP BY GROUPING SETS ((), (sex), (race))
