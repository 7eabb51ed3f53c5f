-- uses: form_fields
WITH forms AS (
    SELECT DISTINCT form_id, participant_id,
        CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL) END AS form
    FROM participant_forms
), entries AS (
    SELECT *,
        json_extract(form, input_name) AS entry,
        CASE
            WHEN entry IS NULL OR json_type(entry) = 'NULL' THEN true
            WHEN input_type = 'text' THEN json_type(entry) = 'VARCHAR' AND list_contains(categories, entry ->> '$')
            WHEN json_type(entry) NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN false
            ELSE entry::DOUBLE BETWEEN lowest AND highest AND (input_type = 'double' OR entry::DOUBLE % 1 = 0)
        END AS passes
    FROM (SELECT *, unnest((SELECT list(f) FROM form_fields f), max_depth := 2) FROM forms)
), judged AS (
    SELECT form_id, participant_id,
        CASE WHEN form IS NULL THEN 'malformed' WHEN bool_and(passes) THEN 'accepted' ELSE 'invalid' END AS verdict,
        if(form IS NULL, NULL, coalesce(string_agg(input_name, ',' ORDER BY input_name) FILTER (NOT passes), ''))
            AS violations,
        if(form IS NULL, NULL, count(*) - count(entry)) AS defaults_used,
        if(verdict = 'accepted', to_json(map(list(input_name), list(coalesce(entry, default_json::JSON)))), NULL)
            AS inputs
    FROM entries
    GROUP BY form_id, participant_id, form
)
SELECT * EXCLUDE inputs,
    (inputs ->> 'age')::DOUBLE::INT AS age,
    (inputs ->> 'sex') AS sex,
    (inputs ->> 'race') AS race,
    (inputs ->> 'bmi')::DOUBLE AS bmi,
    (inputs ->> 'baseline_lab_score')::DOUBLE AS baseline_lab_score,
    (inputs ->> 'disease_severity')::DOUBLE AS disease_severity,
    (inputs ->> 'prior_treatments')::DOUBLE::INT AS prior_treatments,
    (inputs ->> 'visit1_symptom_score')::DOUBLE AS visit1_symptom_score,
    (inputs ->> 'visit1_adherence_rate')::DOUBLE AS visit1_adherence_rate,
    (inputs ->> 'visit1_ae_count')::DOUBLE::INT AS visit1_ae_count,
    (inputs ->> 'visit2_symptom_score')::DOUBLE AS visit2_symptom_score,
    (inputs ->> 'visit2_adherence_rate')::DOUBLE AS visit2_adherence_rate,
    (inputs ->> 'visit2_ae_count')::DOUBLE::INT AS visit2_ae_count,
    (inputs ->> 'missed_appointments')::DOUBLE::INT AS missed_appointments,
    (inputs ->> 'communication_score')::DOUBLE AS communication_score
FROM judged
