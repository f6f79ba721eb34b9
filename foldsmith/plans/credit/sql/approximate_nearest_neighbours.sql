WITH points AS (
    SELECT sk_id_curr, target, ext_source_1 AS x, ext_source_2 AS y, ext_source_3 AS z
    FROM applications WHERE x + y + z IS NOT NULL
), nearest AS (
    SELECT own.sk_id_curr, other.sk_id_curr AS id, other.target,
        (own.x - other.x) ** 2 + (own.y - other.y) ** 2 + (own.z - other.z) ** 2 AS squared
    FROM points own JOIN points other ON own.target IS NULL AND other.target IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY own.sk_id_curr ORDER BY squared, id) <= 3
)
SELECT sk_id_curr, list(id ORDER BY squared, id) AS neighbour_ids, sqrt(max(squared)) AS distance,
    (avg(target) > 0.5)::INT AS predicted
FROM nearest
GROUP BY sk_id_curr
