-- The prepared inputs of every participant, and whether they are a training row.
-- uses: prepared_records, labels
SELECT record_id AS participant_id,
    record_id IN (SELECT participant_id FROM labels) AS is_training,
    * EXCLUDE (source, record_id)
FROM prepared_records
WHERE source = 'participant'
