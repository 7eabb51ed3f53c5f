-- uses: claim_facts
SELECT department, payer_type,
    sum(bill - payment) AS leakage,
    sum(if(status IN ('Paid', 'Denied'), 0, bill - payment)) AS undecided,
    sum(if(status IN ('Paid', 'Denied'), bill - allowance, 0)) AS not_approved,
    sum(underpaid_by) AS underpaid,
    sum(if(status = 'Paid' AND payment > allowance, allowance - payment, 0)) AS overpaid,
    sum(if(is_denied AND denial_reason IN ('Incomplete Documentation', 'Missing Pre-Authorization', 'Timely Filing'),
        allowance - payment, 0)) AS preventable_denied,
    sum(if(is_denied, allowance - payment, 0)) - preventable_denied AS other_denied
FROM claim_facts
GROUP BY department, payer_type
