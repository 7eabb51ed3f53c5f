-- uses: prepared_participants, training_categories
WITH filled AS (
    SELECT participant_id,
        coalesce(age, median(age::DOUBLE) FILTER (is_training) OVER ())
            AS age,
        coalesce(sex, (SELECT category FROM training_categories WHERE input_name = 'sex' AND is_most_frequent))
            AS sex,
        coalesce(race, (SELECT category FROM training_categories WHERE input_name = 'race' AND is_most_frequent))
            AS race,
        coalesce(bmi, median(bmi::DOUBLE) FILTER (is_training) OVER ())
            AS bmi,
        coalesce(baseline_lab_score, median(baseline_lab_score::DOUBLE) FILTER (is_training) OVER ())
            AS baseline_lab_score,
        coalesce(disease_severity, median(disease_severity::DOUBLE) FILTER (is_training) OVER ())
            AS disease_severity,
        coalesce(prior_treatments, median(prior_treatments::DOUBLE) FILTER (is_training) OVER ())
            AS prior_treatments,
        coalesce(visit1_symptom_score, median(visit1_symptom_score::DOUBLE) FILTER (is_training) OVER ())
            AS visit1_symptom_score,
        coalesce(visit1_adherence_rate, median(visit1_adherence_rate::DOUBLE) FILTER (is_training) OVER ())
            AS visit1_adherence_rate,
        coalesce(visit1_ae_count, median(visit1_ae_count::DOUBLE) FILTER (is_training) OVER ())
            AS visit1_ae_count,
        coalesce(visit2_symptom_score, median(visit2_symptom_score::DOUBLE) FILTER (is_training) OVER ())
            AS visit2_symptom_score,
        coalesce(visit2_adherence_rate, median(visit2_adherence_rate::DOUBLE) FILTER (is_training) OVER ())
            AS visit2_adherence_rate,
        coalesce(visit2_ae_count, median(visit2_ae_count::DOUBLE) FILTER (is_training) OVER ())
            AS visit2_ae_count,
        coalesce(missed_appointments, median(missed_appointments::DOUBLE) FILTER (is_training) OVER ())
            AS missed_appointments,
        coalesce(communication_score, median(communication_score::DOUBLE) FILTER (is_training) OVER ())
            AS communication_score
    FROM prepared_participants
), value_counts AS (
    SELECT participant_id, list_count([unpack(COLUMNS(*)::VARCHAR)]) AS present FROM filled
    UNION ALL
    SELECT participant_id, -list_count([unpack(COLUMNS(* EXCLUDE is_training)::VARCHAR)]) FROM prepared_participants
)
SELECT *
FROM filled JOIN (SELECT participant_id, sum(present) AS imputed FROM value_counts GROUP BY ALL) USING (participant_id)
