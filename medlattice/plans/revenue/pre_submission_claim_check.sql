WITH openings AS (
    SELECT *
    FROM claim_events
    WHERE event_kind = 'opened'
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY event_at, event_id) = 1
), authorized AS (
    SELECT DISTINCT claim_id, true AS is_authorized
    FROM openings JOIN authorizations USING (patient_id, payer_id, service_line)
    WHERE service_date BETWEEN valid_from AND coalesce(valid_to, service_date)
), covered AS (
    SELECT DISTINCT claim_id, true AS is_covered
    FROM openings JOIN coverage USING (patient_id, payer_id)
    WHERE service_date BETWEEN covered_from AND coalesce(covered_to, service_date)
), repeats AS (
    SELECT DISTINCT o.claim_id, true AS is_repeat
    FROM openings o JOIN openings earlier USING (patient_id, payer_id, service_date, billed_amount)
    WHERE (earlier.event_at, earlier.claim_id) < (o.event_at, o.claim_id)
)
SELECT claim_id, event_at AS opened_at, o.payer_id, department, billed_amount,
    concat_ws(',',
        if(is_repeat, 'already_billed', NULL),
        if(encounter_id IS NULL OR patient_id IS NULL OR department IS NULL OR service_line IS NULL
            OR service_date IS NULL OR billed_amount IS NULL, 'missing_field', NULL),
        if(billed_amount <= 0, 'nothing_billed', NULL),
        if(event_at::DATE - service_date > 365, 'past_filing_limit', NULL),
        if(service_date > event_at::DATE, 'service_in_future', NULL),
        if(department NOT IN ('ICU', 'Surgery', 'Emergency', 'Med/Surg', 'Cardiology', 'Oncology', 'Pediatrics'),
            'unknown_department', NULL),
        if(service_line NOT IN ('Inpatient', 'Outpatient', 'Observation', 'Imaging', 'Laboratory'),
            'unknown_service_line', NULL)
    ) AS paperwork_issues,
    if(is_authorized, '', 'not_authorized') AS authorization_issues,
    concat_ws(',',
        if(o.payer_id IS NULL OR o.payer_type IS NULL, 'missing_payer', NULL),
        if(is_covered, NULL, 'not_covered'),
        if(o.payer_type <> p.payer_type, 'payer_type_mismatch', NULL),
        if(o.payer_id IS NOT NULL AND p.payer_id IS NULL, 'unlisted_payer', NULL)
    ) AS eligibility_issues,
    CASE
        WHEN paperwork_issues || authorization_issues || eligibility_issues <> '' THEN 'hold'
        WHEN department IN ('ICU', 'Surgery', 'Emergency') OR o.payer_type IN ('Self-Pay', 'Medicaid') THEN 'review'
        ELSE 'release'
    END AS decision
FROM openings o
LEFT JOIN authorized USING (claim_id)
LEFT JOIN covered USING (claim_id)
LEFT JOIN repeats USING (claim_id)
LEFT JOIN payers p ON o.payer_id = p.payer_id
