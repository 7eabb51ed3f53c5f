-- uses: training_categories
SELECT participant_id,
    category_no AS feature_no,
    input_name || '_' || category AS feature,
    (own_category IS NOT DISTINCT FROM category)::INT AS feature_value
FROM prepared_participants UNPIVOT INCLUDE NULLS (own_category FOR input_name IN (sex, race))
JOIN training_categories USING (input_name)
