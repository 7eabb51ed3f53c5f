WITH verdicts AS (
    SELECT billed_amount,
        encounter_id IS NULL OR department IS NULL OR c.payer_id IS NULL OR service_date IS NULL
            OR status IS NULL OR billed_amount IS NULL AS missing_value,
        status NOT IN ('Paid', 'Denied', 'Pending') AS unknown_status,
        c.payer_id IS NOT NULL AND p.payer_id IS NULL AS unlisted_payer,
        c.payer_type <> p.payer_type AS payer_type_mismatch,
        year(service_date) NOT IN (2024, 2025) AS outside_period,
        decided_date < service_date AS decided_before_service,
        billed_amount < 0 OR allowed_amount < 0 OR paid_amount < 0 OR days_in_ar < 0 AS negative_value,
        paid_amount > allowed_amount OR allowed_amount > billed_amount AS amounts_out_of_order,
        status = 'Denied' AND denial_reason IS NULL AS denial_without_reason
    FROM claims c LEFT JOIN payers p ON c.payer_id = p.payer_id
)
SELECT rule_name,
    count(*) FILTER (is_broken) AS claims,
    coalesce(sum(billed_amount) FILTER (is_broken), 0) AS billed,
    100 * claims / count(*) AS claim_share
FROM verdicts UNPIVOT INCLUDE NULLS (is_broken FOR rule_name IN (COLUMNS(* EXCLUDE billed_amount)))
GROUP BY rule_name
