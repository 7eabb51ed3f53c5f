-- uses: revenue_kpis
SELECT stage_no, stage, amount,
    100 * amount / nullif(billed, 0) AS percent_of_billed,
    lag(amount) OVER (ORDER BY stage_no) - amount AS loss
FROM revenue_kpis,
    LATERAL (VALUES (1, 'Billed', billed), (2, 'Approved', allowed), (3, 'Collected', paid))
        AS stages(stage_no, stage, amount)
