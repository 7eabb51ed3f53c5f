-- Each known outcome once.
SELECT DISTINCT * FROM trial_outcomes WHERE dropout IN (0, 1)
