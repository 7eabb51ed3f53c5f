-- Shapley values by their definition: for each leaf, a weighted sum over all coalitions of its players.
-- uses: leaf_departures
WITH players AS (
    SELECT node_id, leaf_value, feature, player_bit,
        product(share) AS share,
        (count(*) OVER (PARTITION BY node_id))::INT AS player_count
    FROM leaf_steps
    GROUP BY node_id, leaf_value, feature, player_bit
), worths AS (
    SELECT node_id, departures, coalition, bit_count(coalition)::INT AS size,
        leaf_value * product(if(coalition & player_bit = 0, share, (departures & player_bit = 0)::DOUBLE)) AS worth
    FROM (
        SELECT *, unnest(range(1 << player_count)) AS coalition
        FROM (SELECT *, unnest(range(1 << player_count)) AS departures FROM players)
    )
    GROUP BY node_id, leaf_value, departures, coalition
), leaf_values AS (
    SELECT node_id, departures, feature,
        sum(worth * CASE
            WHEN coalition & player_bit > 0 THEN factorial(size - 1) * factorial(player_count - size)
            ELSE -factorial(size) * factorial(player_count - size - 1)
        END / factorial(player_count)) AS shap_value
    FROM worths JOIN players USING (node_id)
    GROUP BY ALL
)
SELECT source, record_id, feature,
    sum(v.shap_value) AS shap_value,
    row_number() OVER (PARTITION BY source, record_id ORDER BY abs(round(sum(v.shap_value), 9)) DESC, feature)
        AS driver_rank
FROM leaf_departures JOIN leaf_values v USING (node_id, departures)
GROUP BY source, record_id, feature
