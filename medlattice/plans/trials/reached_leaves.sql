-- The leaf that each record reaches in each tree.
-- uses: leaf_departures
SELECT source, record_id, node_id FROM leaf_departures WHERE departures = 0
UNION ALL
SELECT source, record_id, unnest((SELECT list(node_id) FROM leaf_paths WHERE len(steps) = 0)) FROM prepared_records
