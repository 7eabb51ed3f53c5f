-- uses: scored_participants
SELECT decile,
    count(*) AS participants,
    sum(dropout) AS dropouts,
    100 * avg(probability) AS predicted_rate,
    100 * avg(dropout) AS observed_rate,
    100 * sum(dropouts) OVER (ORDER BY decile) / nullif(sum(dropouts) OVER (), 0) AS cumulative_recall
FROM (
    SELECT *,
        10 * (row_number() OVER (ORDER BY probability DESC, participant_id) - 1) // count(*) OVER () + 1 AS decile
    FROM scored_participants
    WHERE dropout IS NOT NULL
)
GROUP BY decile
