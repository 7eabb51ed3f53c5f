-- uses: revenue_kpis
SELECT tile.*
FROM revenue_kpis, LATERAL (VALUES
    (1, 'Total Encounters', encounters::DOUBLE, format('{:,}', encounters)),
    (2, 'Total Billed', billed::DOUBLE, printf('$%.1fM', billed / 1e6)),
    (3, 'Total Allowed', allowed::DOUBLE, printf('$%.1fM', allowed / 1e6)),
    (4, 'Total Paid', paid::DOUBLE, printf('$%.1fM', paid / 1e6)),
    (5, 'Net Revenue', net_revenue::DOUBLE, printf('$%.1fM', net_revenue / 1e6)),
    (6, 'Avg Days in AR', avg_days_in_ar, trunc(avg_days_in_ar)::BIGINT || ' days'),
    (7, 'Collection Rate', collection_rate, printf('%.1f%%', collection_rate)),
    (8, 'Denial Rate', denial_rate, printf('%.1f%%', denial_rate)),
    (9, 'Underpayment', underpayment::DOUBLE, printf('$%.1fM', underpayment / 1e6)),
    (10, 'Total Claims', claims::DOUBLE, format('{:,}', claims))
) AS tile(tile_no, caption, kpi_value, kpi_text)
