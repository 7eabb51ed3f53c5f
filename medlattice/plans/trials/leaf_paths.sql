-- Every leaf with the steps that lead to it from its tree's root.
WITH RECURSIVE descent AS (
    SELECT node_id, cover AS root_cover,
        []::STRUCT(feature VARCHAR, threshold DOUBLE, missing_left BOOLEAN, goes_left BOOLEAN, share DOUBLE)[] AS steps
    FROM model_nodes
    WHERE node_id NOT IN (SELECT unnest([left_id, right_id]) FROM model_nodes WHERE NOT is_leaf)
    UNION ALL
    SELECT child.node_id, root_cover, list_append(steps, {
        feature: split.feature,
        threshold: split.threshold,
        missing_left: split.missing_left,
        goes_left: child.node_id = split.left_id,
        share: child.cover / split.cover
    })
    FROM descent
    JOIN model_nodes split USING (node_id)
    JOIN model_nodes child ON child.node_id IN (split.left_id, split.right_id)
    WHERE NOT split.is_leaf
)
SELECT node_id, tree_no, leaf_value, cover, root_cover, steps
FROM descent JOIN model_nodes USING (node_id)
WHERE is_leaf
