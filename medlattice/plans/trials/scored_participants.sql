-- Every participant with the deployed model's score, the trial's phase and the outcome, if known.
-- uses: record_scores, labels
SELECT p.participant_id, p.trial_id, trial_phase, sex, race, dropout, recorded_on,
    margin, probability, prediction, predicted_class, risk_bucket,
    (prediction = 1 AND dropout = 1) IS TRUE AS is_tp,
    (prediction = 1 AND dropout = 0) IS TRUE AS is_fp,
    (prediction = 0 AND dropout = 1) IS TRUE AS is_fn,
    (prediction = 0 AND dropout = 0) IS TRUE AS is_tn
FROM participants p
JOIN record_scores ON source = 'participant' AND record_id = p.participant_id
LEFT JOIN labels USING (participant_id)
LEFT JOIN trials USING (trial_id)
