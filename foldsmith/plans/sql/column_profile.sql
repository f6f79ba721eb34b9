WITH counts AS (
    FROM (UNPIVOT (SELECT 'applications' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM applications)
        ON COLUMNS(* EXCLUDE (table_name, n_rows)) INTO NAME column_name VALUE n_filled)
    UNION ALL
    FROM (UNPIVOT (SELECT 'trips' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM trips)
        ON COLUMNS(* EXCLUDE (table_name, n_rows)) INTO NAME column_name VALUE n_filled)
    UNION ALL
    FROM (UNPIVOT (SELECT 'passengers' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM passengers)
        ON COLUMNS(* EXCLUDE (table_name, n_rows)) INTO NAME column_name VALUE n_filled)
    UNION ALL
    FROM (UNPIVOT (SELECT 'gene_variants' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM gene_variants)
        ON COLUMNS(* EXCLUDE (table_name, n_rows)) INTO NAME column_name VALUE n_filled)
)
SELECT table_name, column_name,
    CASE data_type WHEN 'DOUBLE' THEN 'float' WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp'
        ELSE 'integer' END AS kind,
    n_rows, n_filled
FROM counts JOIN information_schema.columns USING (table_name, column_name)
