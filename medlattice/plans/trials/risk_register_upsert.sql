-- uses: scored_participants, scored_forms
SELECT participant_id, form_id,
    coalesce(latest.probability, initial.probability) AS probability,
    coalesce(latest.risk_bucket, initial.risk_bucket) AS risk_bucket,
    initial.risk_bucket AS initial_bucket
FROM scored_participants initial
FULL JOIN (
    SELECT *
    FROM scored_forms
    WHERE participant_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY participant_id ORDER BY submitted_at DESC, form_id DESC) = 1
) latest USING (participant_id)
