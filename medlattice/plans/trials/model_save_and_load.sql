-- uses: scored_participants
SELECT participant_id, margin, probability, prediction, risk_bucket FROM scored_participants
