WITH cells AS (
    SELECT sk_id_curr, name, x::DOUBLE AS x
    FROM (SELECT * REPLACE (nullif(days_employed, 365243) AS days_employed) FROM applications)
        UNPIVOT (x FOR name IN (
            COLUMNS(lambda c: c NOT SIMILAR TO 'sk_id_curr|target|name_.*|code_gender|flag_own_.*|.*_type')))
), pairs AS (
    SELECT score.name AS score_name, other.name AS column_name, count(*) AS n_pairs,
        corr(score.x, other.x) AS correlation
    FROM cells score JOIN cells other USING (sk_id_curr)
    WHERE score.name LIKE 'ext_source_%' AND other.name != score.name
    GROUP BY ALL
    HAVING count(DISTINCT score.x) > 1 AND count(DISTINCT other.x) > 1
)
SELECT score_name, side,
    row_number() OVER (PARTITION BY score_name, side
        ORDER BY round(if(side = 'top', -correlation, correlation), 12), column_name)::INT AS place,
    column_name, n_pairs, correlation
FROM (SELECT *, unnest(['top', 'bottom']) AS side FROM pairs)
QUALIFY place <= if(score_name = 'ext_source_1', 20, 15)
