SELECT * REPLACE (40 - iy AS iy) FROM {{play_tiles}}
