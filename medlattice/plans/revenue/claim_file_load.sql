-- uses: judged_lines
SELECT field[1]::BIGINT AS claim_id,
    field[2]::BIGINT AS encounter_id,
    field[3]::BIGINT AS patient_id,
    field[4] AS department,
    field[5] AS service_line,
    field[6]::BIGINT AS payer_id,
    field[7] AS payer_type,
    field[8]::DATE AS service_date,
    field[9]::DATE AS decided_date,
    field[10]::INT AS days_in_ar,
    field[11] AS status,
    field[12] AS denial_reason,
    field[13] AS appeal_outcome,
    field[14]::DECIMAL(18, 2) AS billed_amount,
    field[15]::DECIMAL(18, 2) AS allowed_amount,
    field[16]::DECIMAL(18, 2) AS paid_amount,
    field[17] AS biller_note,
    line_id
FROM judged_lines
WHERE verdict = 'good'
QUALIFY line_id = max(line_id) OVER (PARTITION BY claim_id)
