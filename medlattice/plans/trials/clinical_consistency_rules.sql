-- uses: prepared_participants
SELECT p.* EXCLUDE is_training,
    p.age IS DISTINCT FROM raw.age AS age_clamped,
    coalesce(p.visit2_symptom_score, p.visit2_adherence_rate, p.visit2_ae_count) IS NULL
        AND coalesce(raw.visit2_symptom_score, raw.visit2_adherence_rate, raw.visit2_ae_count) IS NOT NULL
        AS visit2_cleared
FROM prepared_participants p JOIN clean_participants raw USING (participant_id)
