SELECT *
FROM (
    SELECT claim_id, payer_id, billed_amount, event_at AS opened_at, event_at + INTERVAL 80 DAY AS alert_at
    FROM claim_events
    WHERE event_kind = 'opened'
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY event_at, event_id) = 1
) opening
WHERE alert_at <= (SELECT max(event_at) FROM claim_events)
    AND NOT EXISTS (
        SELECT 1
        FROM claim_events e
        WHERE e.claim_id = opening.claim_id AND e.event_kind IN ('decided', 'voided') AND e.event_at <= alert_at
    )
