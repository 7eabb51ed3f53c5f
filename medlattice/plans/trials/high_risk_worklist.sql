-- uses: scored_participants, shap_values
SELECT participant_id, trial_id, probability,
    row_number() OVER (ORDER BY probability DESC, participant_id) AS priority,
    row_number() OVER (PARTITION BY trial_id ORDER BY probability DESC, participant_id) AS trial_priority,
    feature AS concern,
    shap_value AS concern_shap
FROM scored_participants
LEFT JOIN (
    SELECT *
    FROM shap_values
    WHERE round(shap_value, 9) > 0
    QUALIFY row_number() OVER (PARTITION BY participant_id ORDER BY round(shap_value, 9) DESC, feature) = 1
) USING (participant_id)
WHERE probability >= 0.30
