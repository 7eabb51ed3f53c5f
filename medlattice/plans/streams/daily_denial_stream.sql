SELECT event_at::DATE AS decision_day,
    department,
    count(*) AS decisions,
    count(*) FILTER (status = 'Denied') AS denied,
    coalesce(sum(allowed_amount) FILTER (status = 'Denied'), 0) AS denied_amount,
    100 * denied / decisions AS denial_rate
FROM (SELECT DISTINCT * FROM claim_events WHERE event_kind = 'decided')
GROUP BY decision_day, department
