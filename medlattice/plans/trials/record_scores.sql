-- The deployed model's score for every record.
-- uses: reached_leaves
SELECT source, record_id,
    sum(leaf_value ORDER BY tree_no) AS margin,
    1 / (1 + exp(-margin)) AS probability,
    (probability >= 0.30)::INT AS prediction,
    if(prediction = 1, 'Dropout (1)', 'Completer (0)') AS predicted_class,
    CASE WHEN probability < 0.15 THEN 'Low' WHEN probability < 0.30 THEN 'Moderate' ELSE 'High' END AS risk_bucket
FROM reached_leaves JOIN model_nodes USING (node_id)
GROUP BY source, record_id
