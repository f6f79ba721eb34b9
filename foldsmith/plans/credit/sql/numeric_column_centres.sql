-- The added row of nulls gives every column its row even when the table is empty.
WITH cells AS (
    SELECT *, count(x) OVER (PARTITION BY column_name, x) AS frequency
    FROM (SELECT COLUMNS(lambda name: name NOT SIMILAR TO 'sk_id_curr|name_.*|code_gender|flag_own_.*|.*_type')::DOUBLE
          FROM (FROM applications UNION ALL BY NAME SELECT NULL AS sk_id_curr))
        UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(x) AS n_filled, avg(x) AS mean_value, median(x) AS median_value,
    first(x ORDER BY frequency DESC, x) AS mode_value
FROM cells
GROUP BY column_name
