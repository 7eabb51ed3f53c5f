-- uses: clean_participants
SELECT unnest(['csv', 'json', 'parquet']) AS file_format,
    * REPLACE (
        nullif(retention_arm, '') AS retention_arm,
        nullif(sex, '') AS sex,
        nullif(race, '') AS race,
        nullif(coordinator_note, '') AS coordinator_note
    )
FROM clean_participants
