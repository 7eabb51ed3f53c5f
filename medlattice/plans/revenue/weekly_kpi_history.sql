WITH weeks AS (
    SELECT unnest(generate_series(DATE '2026-01-04', DATE '2026-07-05', INTERVAL 7 DAY))::DATE AS week_end
), versions AS (
    SELECT *, 'ledger' AS event_kind, TIMESTAMP '-infinity' AS event_at FROM claims
    UNION ALL BY NAME
    SELECT * FROM claim_events
), latest AS (
    SELECT *, coalesce(allowed_amount, 0) - coalesce(paid_amount, 0) AS shortfall
    FROM weeks JOIN versions ON event_at::DATE <= week_end
    QUALIFY row_number() OVER (PARTITION BY week_end, claim_id ORDER BY event_at DESC, event_id DESC) = 1
), totals AS (
    SELECT week_end,
        count(claim_id) AS claims,
        count(DISTINCT encounter_id) AS encounters,
        coalesce(sum(billed_amount), 0) AS billed,
        coalesce(sum(allowed_amount), 0) AS allowed,
        coalesce(sum(paid_amount), 0) AS paid,
        coalesce(sum(shortfall) FILTER (status = 'Paid' AND shortfall > 0), 0) AS underpayment,
        avg(days_in_ar) AS avg_days_in_ar,
        100 * paid / nullif(billed, 0) AS collection_rate,
        100 * count(*) FILTER (status = 'Denied') / nullif(count(claim_id), 0) AS denial_rate
    FROM weeks LEFT JOIN (SELECT * FROM latest WHERE event_kind <> 'voided') USING (week_end)
    GROUP BY week_end
)
SELECT *,
    paid - coalesce(lag(paid) OVER (ORDER BY week_end), (SELECT sum(paid_amount) FROM claims), 0) AS paid_change
FROM totals
