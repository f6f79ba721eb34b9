WITH photos AS (
    SELECT * FROM dish_images WHERE height > 0 AND width > 0 AND len(pixels) = 3 * height::HUGEINT * width
), plans AS (
    SELECT *, 'squish' AS method, 16 AS side, 16 AS n_rows, 16 AS n_columns FROM photos
    UNION ALL
    SELECT *, 'crop', 14, 16 * height // least(height, width), 16 * width // least(height, width) FROM photos
)
SELECT img_name, method, side, list_select(pixels, [
    1 + i % 3
    + 3 * width * floor((i // 3 // side + (n_rows - side) // 2 + 0.5) * height / n_rows)::INT
    + 3 * floor((i // 3 % side + (n_columns - side) // 2 + 0.5) * width / n_columns)::INT
    FOR i IN range(side * side * 3)]) AS pixels
FROM plans
