-- uses: scored_forms, record_shap_values
SELECT form_id, driver_rank, participant_id, probability,
    printf('%.3f', probability) AS probability_text,
    risk_bucket, predicted_class, feature, shap_value,
    round(shap_value, 9) > 0 AS raises_risk
FROM scored_forms JOIN record_shap_values ON source = 'form' AND record_id = form_id
WHERE driver_rank <= 10
