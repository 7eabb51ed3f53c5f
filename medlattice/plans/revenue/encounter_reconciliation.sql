SELECT coalesce(e.encounter_id, c.encounter_id) AS encounter_id,
    CASE
        WHEN c.encounter_id IS NULL THEN 'unbilled'
        WHEN e.encounter_id IS NULL THEN 'unknown_encounter'
        WHEN bool_or(c.patient_id <> e.patient_id) THEN 'patient_mismatch'
    END AS finding,
    e.department, encounter_date,
    count(claim_id) AS claims,
    coalesce(sum(billed_amount), 0) AS billed
FROM (SELECT DISTINCT * FROM encounters) e
FULL JOIN (SELECT * FROM claims WHERE encounter_id IS NOT NULL) c ON e.encounter_id = c.encounter_id
GROUP BY e.encounter_id, c.encounter_id, e.department, encounter_date
HAVING finding IS NOT NULL
