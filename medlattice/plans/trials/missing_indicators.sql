-- uses: prepared_participants
SELECT participant_id,
    (age IS NULL)::INT AS age_missing,
    (bmi IS NULL)::INT AS bmi_missing,
    (baseline_lab_score IS NULL)::INT AS baseline_lab_score_missing,
    (disease_severity IS NULL)::INT AS disease_severity_missing,
    (prior_treatments IS NULL)::INT AS prior_treatments_missing,
    (visit1_symptom_score IS NULL)::INT AS visit1_symptom_score_missing,
    (visit1_adherence_rate IS NULL)::INT AS visit1_adherence_rate_missing,
    (visit1_ae_count IS NULL)::INT AS visit1_ae_count_missing,
    (visit2_symptom_score IS NULL)::INT AS visit2_symptom_score_missing,
    (visit2_adherence_rate IS NULL)::INT AS visit2_adherence_rate_missing,
    (visit2_ae_count IS NULL)::INT AS visit2_ae_count_missing,
    (missed_appointments IS NULL)::INT AS missed_appointments_missing,
    (communication_score IS NULL)::INT AS communication_score_missing
FROM prepared_participants
