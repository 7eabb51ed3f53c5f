-- For each record and leaf, the bits of the players at whose splits the record leaves the leaf's path.
-- uses: prepared_records, leaf_steps
WITH features AS (
    SELECT source, record_id, feature,
        CASE
            WHEN starts_with(feature, 'sex_') THEN (feature IS NOT DISTINCT FROM 'sex_' || sex)::DOUBLE
            WHEN starts_with(feature, 'race_') THEN (feature IS NOT DISTINCT FROM 'race_' || race)::DOUBLE
            WHEN ends_with(feature, '_missing') THEN ((inputs ->> replace(feature, '_missing', '')) IS NULL)::DOUBLE
            ELSE (inputs ->> feature)::DOUBLE
        END AS value
    FROM (
        SELECT *, to_json(r) AS inputs,
            unnest((SELECT list(DISTINCT feature) FROM leaf_steps)) AS feature
        FROM prepared_records r
    )
)
SELECT source, record_id, node_id,
    bit_or(if(coalesce(value < threshold, missing_left) = goes_left, 0, player_bit)) AS departures
FROM features JOIN leaf_steps USING (feature)
GROUP BY ALL
