-- A row per step to a leaf. The distinct features on a path are its players, each with a bit of its own.
-- uses: leaf_paths
SELECT *, 1 << (dense_rank() OVER (PARTITION BY node_id ORDER BY feature) - 1) AS player_bit
FROM (SELECT node_id, leaf_value, unnest(steps, recursive := true) FROM leaf_paths)
