WITH photos AS (
    SELECT * FROM dish_images WHERE height > 0 AND width > 0 AND len(pixels) = 3 * height::HUGEINT * width
)
SELECT img_name, height, width, list_transform(pixels, lambda x, i:
    (x / 255 - [0.485, 0.456, 0.406][1 + (i - 1) % 3]) / [0.229, 0.224, 0.225][1 + (i - 1) % 3]) AS normalized
FROM photos
