-- Every line of the claim files with its 17 unquoted fields and the first verdict that applies to it.
WITH split AS (
    SELECT *,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){17}') AS is_sound,
        [
            nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS field
    FROM claim_exports
)
SELECT line_id, file_name, field,
    CASE
        WHEN line_no = 1 OR line_text = '' THEN 'skipped'
        WHEN NOT is_sound THEN 'malformed'
        WHEN field[1] IS NULL THEN 'no_claim_id'
        WHEN list_contains(
            [regexp_full_match(field[n], '-?\d+') AND try_cast(coalesce(field[n], '0') AS BIGINT) IS NOT NULL
                FOR n IN [1, 2, 3, 6]]
            || [regexp_full_match(field[10], '-?\d+') AND try_cast(coalesce(field[10], '0') AS INT) IS NOT NULL]
            || [regexp_full_match(field[n], '-?0*\d{1,16}(\.\d\d?)?') FOR n IN [14, 15, 16]]
            || [field[n] = coalesce(strftime(try_cast(field[n] AS DATE), '%Y-%m-%d'), '') FOR n IN [8, 9]],
            false
        ) THEN 'bad_value'
        ELSE 'good'
    END AS verdict
FROM split
