-- uses: scored_participants
WITH counts AS (
    SELECT cutoff_percent,
        count(*) FILTER (probability >= cutoff_percent / 100 AND dropout = 1) AS tp,
        count(*) FILTER (probability >= cutoff_percent / 100 AND dropout = 0) AS fp,
        count(*) FILTER (probability < cutoff_percent / 100 AND dropout = 1) AS fn,
        count(*) FILTER (probability < cutoff_percent / 100 AND dropout = 0) AS tn
    FROM (SELECT probability, dropout, unnest(range(1, 100)) AS cutoff_percent FROM scored_participants)
    GROUP BY cutoff_percent
)
SELECT *,
    100 * tp / nullif(tp + fn, 0) AS recall,
    100 * tp / nullif(tp + fp, 0) AS precision_rate,
    100 * (tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy,
    200 * tp / nullif(2 * tp + fp + fn, 0) AS f1,
    cutoff_percent IS NOT DISTINCT FROM max(if(recall >= 90, cutoff_percent, NULL)) OVER () AS is_chosen
FROM counts
