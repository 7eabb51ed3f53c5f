SELECT unnest(['csv', 'json', 'parquet']) AS file_format,
    * REPLACE (
        nullif(department, '') AS department,
        nullif(service_line, '') AS service_line,
        nullif(payer_type, '') AS payer_type,
        nullif(status, '') AS status,
        nullif(denial_reason, '') AS denial_reason,
        nullif(appeal_outcome, '') AS appeal_outcome,
        nullif(biller_note, '') AS biller_note
    )
FROM claims
