-- uses: scored_forms
SELECT form_id, participant_id, probability,
    lag(form_id) OVER history AS previous_form_id,
    lag(risk_bucket) OVER history AS previous_bucket
FROM scored_forms
WHERE participant_id IS NOT NULL
WINDOW history AS (PARTITION BY participant_id ORDER BY submitted_at, form_id)
QUALIFY risk_bucket = 'High' AND previous_bucket IS DISTINCT FROM 'High'
