-- The prepared inputs of every participant and of every accepted form.
-- uses: clean_participants, form_intake
SELECT source, record_id,
    CASE WHEN age < 18 THEN 18 WHEN age > 90 THEN 90 ELSE age END AS age,
    sex, race, bmi, baseline_lab_score, disease_severity, prior_treatments, visit1_symptom_score,
    visit1_adherence_rate / 100 AS visit1_adherence_rate,
    visit1_ae_count,
    if(had_visit1, visit2_symptom_score, NULL) AS visit2_symptom_score,
    if(had_visit1, visit2_adherence_rate / 100, NULL) AS visit2_adherence_rate,
    if(had_visit1, visit2_ae_count, NULL) AS visit2_ae_count,
    missed_appointments, communication_score
FROM (
    SELECT *, coalesce(visit1_symptom_score, visit1_adherence_rate, visit1_ae_count) IS NOT NULL AS had_visit1
    FROM (
        SELECT 'participant' AS source, participant_id AS record_id, * FROM clean_participants
        UNION ALL BY NAME
        SELECT 'form' AS source, form_id AS record_id, * FROM form_intake WHERE verdict = 'accepted'
    )
)
