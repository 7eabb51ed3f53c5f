-- uses: claim_facts
SELECT status,
    count(*) AS claims,
    sum(bill - payment) AS balance,
    sum(payment) AS paid,
    CASE status
        WHEN 'Pending' THEN 'Follow up'
        WHEN 'Denied' THEN 'Appeal or write off'
        WHEN 'Paid' THEN 'Collect underpayment'
        ELSE 'Review'
    END AS next_step
FROM claim_facts
WHERE is_open AND days_in_ar > 120
GROUP BY status
