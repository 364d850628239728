-- uses: energy_target_correlation
SELECT feature, n, r,
    abs_r > max(abs_r) FILTER (feature IN ('rv1', 'rv2')) OVER () AS beats_random_controls
FROM energy_target_correlation
WHERE r IS NOT NULL
QUALIFY row_number() OVER (ORDER BY rank DESC) <= 10
