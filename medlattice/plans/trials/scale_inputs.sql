-- uses: prepared_participants
SELECT participant_id,
    (COLUMNS(* EXCLUDE (participant_id, is_training, sex, race))
        - avg(COLUMNS(* EXCLUDE (participant_id, is_training, sex, race))) FILTER (is_training) OVER ())
    / coalesce(nullif(
        stddev_pop(COLUMNS(* EXCLUDE (participant_id, is_training, sex, race))) FILTER (is_training) OVER (), 0), 1)
    AS "\0_scaled"
FROM prepared_participants
