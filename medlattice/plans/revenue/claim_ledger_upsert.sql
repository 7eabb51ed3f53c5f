-- uses: latest_events
SELECT *, NULL AS last_event_id
FROM claims ANTI JOIN latest_events USING (claim_id)
UNION ALL
SELECT e.* EXCLUDE (event_id, event_kind, event_at, received_at), biller_note, event_id
FROM latest_events e LEFT JOIN claims USING (claim_id)
WHERE event_kind <> 'voided'
