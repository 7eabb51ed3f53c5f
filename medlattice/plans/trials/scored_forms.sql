-- Every accepted form with the deployed model's score.
-- uses: record_scores
SELECT DISTINCT form_id, participant_id, submitted_at, probability, prediction, predicted_class, risk_bucket
FROM participant_forms JOIN record_scores ON source = 'form' AND record_id = form_id
