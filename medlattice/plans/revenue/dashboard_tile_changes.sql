-- uses: claim_facts
WITH figures AS (
    SELECT if(grouping(service_quarter) = 1, 'ever', service_quarter::VARCHAR) AS span,
        avg(days_in_ar) AS "Avg Days in AR",
        100 * sum(payment) / nullif(sum(bill), 0) AS "Collection Rate",
        100 * sum(is_denied::INT) / count(*) AS "Denial Rate",
        sum(is_denied::INT)::DOUBLE AS "Total Denied Claims",
        sum(if(is_denied, allowance, 0))::DOUBLE AS "Total Denied $",
        avg(allowance) FILTER (is_denied) AS "Avg Denial Amount",
        100 * avg(if(appeal_outcome = 'Won', 1, 0)) FILTER (is_denied) AS "Successfully Appealed",
        sum(if(is_open, bill - payment, 0))::DOUBLE AS "Total AR",
        sum(if(is_open AND days_in_ar > 120, bill - payment, 0))::DOUBLE AS "120+ Days",
        sum(if(is_open AND days_in_ar < 31, bill - payment, 0))::DOUBLE AS "0-30 Days"
    FROM (SELECT *, date_trunc('quarter', service_date)::DATE AS service_quarter FROM claim_facts)
    GROUP BY ROLLUP (service_quarter)
), spans AS (
    SELECT tile,
        max(figure) FILTER (span = 'ever') AS tile_value,
        max(figure) FILTER (span = '2025-10-01') AS latest,
        max(figure) FILTER (span = '2025-07-01') AS earlier
    FROM figures UNPIVOT INCLUDE NULLS (figure FOR tile IN (COLUMNS(* EXCLUDE (span))))
    GROUP BY tile
), deltas AS (
    SELECT tile, tile_value,
        100 * tile_value / nullif(max(if(tile = 'Total AR', tile_value, NULL)) OVER (), 0) AS ar_share,
        CASE
            WHEN tile IN ('Avg Days in AR', 'Successfully Appealed') OR tile LIKE '% Rate' THEN latest - earlier
            WHEN tile = 'Total Denied Claims' THEN 100 * (coalesce(latest, 0) - earlier) / nullif(earlier, 0)
            WHEN tile = '120+ Days' THEN -ar_share
            WHEN tile = '0-30 Days' THEN ar_share
        END AS delta
    FROM spans
)
SELECT tile, tile_value, delta,
    CASE
        WHEN tile = 'Avg Days in AR' THEN trunc(tile_value)::BIGINT || ' days'
        WHEN tile = 'Successfully Appealed' OR tile LIKE '% Rate' THEN printf('%.0f%%', tile_value)
        WHEN tile = 'Total Denied Claims' THEN format('{:,}', tile_value::BIGINT)
        WHEN tile = 'Avg Denial Amount' THEN format('${:,}', round_even(tile_value, 0)::BIGINT)
        ELSE printf('$%.1fM', tile_value / 1e6)
    END AS value_text,
    if(delta < 0, '-', '+')
        || if(tile = 'Avg Days in AR', trunc(abs(delta))::BIGINT || ' days', round_even(abs(delta), 0)::BIGINT || '%')
        || CASE tile WHEN '120+ Days' THEN ' Critical' WHEN '0-30 Days' THEN ' Healthy' ELSE '' END AS delta_text
FROM deltas
