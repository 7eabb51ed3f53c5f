-- uses: reached_leaves
SELECT node_id, tree_no,
    len(steps) AS depth,
    coalesce(array_to_string([s.feature || if(s.goes_left, ':L', ':R') FOR s IN steps], '/'), '') AS decision_path,
    coalesce(arrivals, 0) AS participants,
    100 * coalesce(arrivals, 0) / (SELECT nullif(count(*), 0) FROM participants) AS current_share,
    100 * cover / root_cover AS training_share,
    100 * coalesce(arrivals, 0) / (SELECT nullif(count(*), 0) FROM participants) - training_share AS shift_points
FROM leaf_paths
LEFT JOIN (
    SELECT node_id, count(*) AS arrivals FROM reached_leaves WHERE source = 'participant' GROUP BY node_id
) USING (node_id)
