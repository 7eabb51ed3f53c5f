-- uses: scored_participants, top_drivers
SELECT participant_id, trial_id, probability, prediction, predicted_class, risk_bucket,
    string_agg(feature, ',' ORDER BY driver_rank) AS top_drivers,
    arg_min(shap_value, driver_rank) AS top_shap_value
FROM scored_participants JOIN top_drivers USING (participant_id)
GROUP BY ALL
