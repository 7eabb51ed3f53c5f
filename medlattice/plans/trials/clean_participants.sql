-- The participants with NaN read as null.
SELECT * REPLACE (
    if(isnan(bmi), NULL, bmi) AS bmi,
    if(isnan(baseline_lab_score), NULL, baseline_lab_score) AS baseline_lab_score,
    if(isnan(disease_severity), NULL, disease_severity) AS disease_severity,
    if(isnan(visit1_symptom_score), NULL, visit1_symptom_score) AS visit1_symptom_score,
    if(isnan(visit1_adherence_rate), NULL, visit1_adherence_rate) AS visit1_adherence_rate,
    if(isnan(visit2_symptom_score), NULL, visit2_symptom_score) AS visit2_symptom_score,
    if(isnan(visit2_adherence_rate), NULL, visit2_adherence_rate) AS visit2_adherence_rate,
    if(isnan(communication_score), NULL, communication_score) AS communication_score
)
FROM participants
