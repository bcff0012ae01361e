SELECT
    row_order,
    speed + accel * 0.5 AS displacement_1,
    speed * 2 + accel * 0.5 * 4 AS displacement_2,
    speed * 3 + accel * 0.5 * 9 AS displacement_3,
    x_std + displacement_1 * sin(dir_std) AS x_1,
    y_std + displacement_1 * cos(dir_std) AS y_1,
    x_std + displacement_2 * sin(dir_std) AS x_2,
    y_std + displacement_2 * cos(dir_std) AS y_2
FROM {{standard_rows}}
