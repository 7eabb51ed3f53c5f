-- uses: scored_participants
WITH scopes AS (
    SELECT unnest(['trial', 'total']) AS grain, unnest([trial_id, NULL]) AS trial_id, probability, dropout
    FROM scored_participants
    WHERE dropout IS NOT NULL
), ranked AS (
    SELECT *,
        (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
        avg(dropout) OVER (PARTITION BY grain, trial_id ORDER BY probability DESC) AS precision_here
    FROM scopes
    WINDOW rising AS (PARTITION BY grain, trial_id ORDER BY probability)
)
SELECT grain, trial_id,
    sum(dropout) AS dropouts,
    sum(1 - dropout) AS completers,
    (sum(mid_rank * dropout) - dropouts * (dropouts + 1) / 2) / nullif(dropouts * completers, 0) AS roc_auc,
    avg(precision_here) FILTER (dropout = 1) AS pr_auc
FROM ranked
GROUP BY grain, trial_id
