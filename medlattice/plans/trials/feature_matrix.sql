-- uses: training_categories
WITH numbers AS (
    SELECT participant_id, is_training,
        unnest(range(13)) AS input_no,
        unnest([unpack(alias(COLUMNS(* EXCLUDE (participant_id, is_training, sex, race))))]) AS input_name,
        unnest([unpack(COLUMNS(* EXCLUDE (participant_id, is_training, sex, race))::DOUBLE)]) AS value
    FROM prepared_participants
), filled AS (
    SELECT participant_id, is_training, input_no AS feature_no, input_name AS feature,
        coalesce(value, median(value) FILTER (is_training) OVER (PARTITION BY input_no), 0) AS value
    FROM numbers
    UNION ALL
    SELECT participant_id, is_training, 13 + input_no, input_name || '_missing', (value IS NULL)::DOUBLE
    FROM numbers
)
SELECT participant_id, feature_no, feature,
    (value - avg(value) FILTER (is_training) OVER same_feature)
        / coalesce(nullif(stddev_pop(value) FILTER (is_training) OVER same_feature, 0), 1) AS feature_value
FROM filled
WINDOW same_feature AS (PARTITION BY feature_no)
UNION ALL
SELECT participant_id, 26 + category_no, input_name || '_' || category,
    coalesce(own_category = category, is_most_frequent)::DOUBLE
FROM prepared_participants UNPIVOT INCLUDE NULLS (own_category FOR input_name IN (sex, race))
JOIN training_categories USING (input_name)
