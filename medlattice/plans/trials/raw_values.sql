-- A row per participant and input, with whether the raw value is missing or outside the form's limits.
-- uses: clean_participants, form_fields
SELECT participant_id, trial_id, input_name, value,
    value IS NULL AS is_missing,
    NOT if(input_type = 'text', list_contains(categories, value), try_cast(value AS DOUBLE) BETWEEN lowest AND highest)
        AS is_outside
FROM (
    SELECT participant_id, trial_id,
        COLUMNS(* EXCLUDE (participant_id, trial_id, enrolled_on, retention_arm, coordinator_note))::VARCHAR
    FROM clean_participants
) UNPIVOT INCLUDE NULLS (value FOR input_name IN (COLUMNS(* EXCLUDE (participant_id, trial_id))))
JOIN form_fields USING (input_name)
