-- uses: record_shap_values
SELECT record_id AS participant_id, feature, shap_value,
    (SELECT sum(leaf_value * cover / root_cover) FROM leaf_paths) AS base_value
FROM record_shap_values
WHERE source = 'participant'
