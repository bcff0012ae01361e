SELECT
    row_order,
    x_std + displacement_1 * sin(radians(dir_std)) AS true_x_1,
    y_std + displacement_1 * cos(radians(dir_std)) AS true_y_1,
    x_std + displacement_2 * sin(radians(dir_std)) AS true_x_2,
    y_std + displacement_2 * cos(radians(dir_std)) AS true_y_2,
    sqrt((true_x_1 - x_1) ** 2 + (true_y_1 - y_1) ** 2) AS drift_1,
    sqrt((true_x_2 - x_2) ** 2 + (true_y_2 - y_2) ** 2) AS drift_2
FROM {{standardize_tracking}}
JOIN {{projected_positions}} USING (row_order)
