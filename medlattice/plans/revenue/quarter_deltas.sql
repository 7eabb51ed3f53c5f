-- uses: report_months, claim_facts
WITH quarters AS (
    SELECT date_trunc('quarter', service_month)::DATE AS quarter_start,
        count(DISTINCT encounter_id)::DOUBLE AS encounters,
        count(claim_id)::DOUBLE AS claims,
        count(*) FILTER (is_denied)::DOUBLE AS denied,
        coalesce(sum(bill), 0)::DOUBLE AS billed,
        coalesce(sum(allowance), 0)::DOUBLE AS allowed,
        coalesce(sum(payment), 0)::DOUBLE AS paid,
        coalesce(sum(underpaid_by), 0)::DOUBLE AS underpayment,
        avg(days_in_ar) AS avg_days_in_ar,
        100 * paid / nullif(billed, 0) AS collection_rate,
        100 * denied / nullif(claims, 0) AS denial_rate,
        100 * count(*) FILTER (is_denied AND appeal_outcome = 'Won') / nullif(denied, 0) AS appeal_success_rate
    FROM report_months LEFT JOIN claim_facts USING (service_month)
    GROUP BY quarter_start
)
SELECT *,
    metric_value - lag(metric_value) OVER history AS absolute_change,
    100 * absolute_change / nullif(abs(lag(metric_value) OVER history), 0) AS relative_change
FROM quarters UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(* EXCLUDE quarter_start)))
WINDOW history AS (PARTITION BY metric ORDER BY quarter_start)
