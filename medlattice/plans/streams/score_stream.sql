-- uses: scored_forms, record_shap_values
SELECT form_id, participant_id, probability, prediction, risk_bucket,
    string_agg(feature, ',' ORDER BY driver_rank) AS top_drivers
FROM scored_forms JOIN record_shap_values ON source = 'form' AND record_id = form_id
WHERE driver_rank <= 10
GROUP BY ALL
