-- uses: raw_values, shap_values
WITH contributions AS (
    SELECT participant_id, regexp_replace(feature, '^(sex|race)_.*|_missing$', '\1') AS input_name,
        sum(shap_value) AS contribution
    FROM shap_values
    GROUP BY ALL
)
SELECT trial_phase, input_name,
    count(*) AS participants,
    avg(abs(coalesce(contribution, 0))) AS importance,
    100 * importance / nullif(sum(importance) OVER (PARTITION BY trial_phase), 0) AS importance_share,
    row_number() OVER (PARTITION BY trial_phase ORDER BY round(importance, 9) DESC, input_name) AS rank_no
FROM raw_values
LEFT JOIN contributions USING (participant_id, input_name)
LEFT JOIN trials USING (trial_id)
GROUP BY trial_phase, input_name
