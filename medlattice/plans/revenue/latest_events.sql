-- The last event of each claim in the change feed.
SELECT *
FROM claim_events
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY event_at DESC, event_id DESC) = 1
