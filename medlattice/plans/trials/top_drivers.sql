-- uses: record_shap_values
SELECT record_id AS participant_id, driver_rank, feature, shap_value, round(shap_value, 9) > 0 AS raises_risk
FROM record_shap_values
WHERE source = 'participant' AND driver_rank <= 10
