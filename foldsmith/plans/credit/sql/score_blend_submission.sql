SELECT sk_id_curr, 0.65 * ext_source_1 + 0.2 * ext_source_2 + 0.15 * ext_source_3 AS blend
FROM applications
WHERE target IS NULL
