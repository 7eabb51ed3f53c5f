-- The entry form's fields: type, limits or categories, and default.
SELECT *
FROM (VALUES
    ('age', 'int', 18, 90, NULL, '55'),
    ('sex', 'text', NULL, NULL, ['Male', 'Female'], '"Male"'),
    ('race', 'text', NULL, NULL, ['White', 'Black', 'Asian', 'Other'], '"White"'),
    ('bmi', 'double', 15, 45, NULL, '27'),
    ('baseline_lab_score', 'double', 0, 200, NULL, '110'),
    ('disease_severity', 'double', 1, 10, NULL, '5'),
    ('prior_treatments', 'int', 0, 20, NULL, '1'),
    ('visit1_symptom_score', 'double', 0, 100, NULL, '50'),
    ('visit1_adherence_rate', 'double', 0, 100, NULL, '80'),
    ('visit1_ae_count', 'int', 0, 20, NULL, '0'),
    ('visit2_symptom_score', 'double', 0, 100, NULL, '45'),
    ('visit2_adherence_rate', 'double', 0, 100, NULL, '75'),
    ('visit2_ae_count', 'int', 0, 20, NULL, '0'),
    ('missed_appointments', 'int', 0, 20, NULL, '0'),
    ('communication_score', 'double', 1, 5, NULL, '3')
) AS fields(input_name, input_type, lowest, highest, categories, default_json)
