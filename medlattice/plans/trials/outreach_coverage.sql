-- uses: scored_participants
SELECT trial_id, risk_bucket,
    count(DISTINCT p.participant_id) AS participants,
    count(DISTINCT contact_id) AS contacts,
    count(DISTINCT i.participant_id) AS contacted,
    participants - contacted AS not_contacted,
    100 * contacted / participants AS coverage_rate,
    100 * contacts / nullif(sum(contacts) OVER (PARTITION BY trial_id), 0) AS contact_share
FROM scored_participants p LEFT JOIN interventions i ON p.participant_id = i.participant_id
GROUP BY trial_id, risk_bucket
