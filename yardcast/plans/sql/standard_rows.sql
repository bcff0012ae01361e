-- The tracking rows with their roles and standard frame.
SELECT *
FROM {{finite_readings}}
JOIN {{player_roles}} USING (row_order)
JOIN {{standardize_tracking}} USING (row_order)
