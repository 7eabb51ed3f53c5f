-- uses: scored_participants
WITH contacts AS (
    SELECT DISTINCT participant_id, risk_bucket, dropout, contact_kind
    FROM scored_participants JOIN interventions USING (participant_id)
    WHERE contacted_at::DATE < recorded_on
), baseline AS (
    SELECT risk_bucket, count(*) AS size, 100 * avg(1 - dropout) AS retention
    FROM scored_participants ANTI JOIN contacts USING (participant_id)
    WHERE dropout IS NOT NULL
    GROUP BY risk_bucket
)
SELECT risk_bucket, contact_kind,
    count(*) AS contacted,
    coalesce(size, 0) AS uncontacted,
    100 * avg(1 - dropout) AS contacted_retention,
    retention AS uncontacted_retention,
    contacted_retention - retention AS lift_points
FROM contacts LEFT JOIN baseline USING (risk_bucket)
GROUP BY risk_bucket, contact_kind, size, retention
