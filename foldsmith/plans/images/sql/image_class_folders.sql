WITH placed AS (
    SELECT img_name, split, if(split = 'test', '0', label::VARCHAR) AS class_name, len(pixels) AS n_values
    FROM dish_images WHERE pixels IS NOT NULL AND class_name IS NOT NULL
), classes AS (
    SELECT class_name, (row_number() OVER (ORDER BY class_name) - 1)::INT AS class_index
    FROM placed WHERE split = 'train' GROUP BY class_name
)
SELECT img_name, split, class_name, if(split = 'test', NULL, class_index) AS class_index, n_values
FROM placed LEFT JOIN classes USING (class_name)
