WITH counts AS (
    SELECT column_name, x, count(x) AS n
    FROM passengers UNPIVOT INCLUDE NULLS (x FOR column_name IN (name, sex, ticket, cabin, embarked))
    WHERE survived IS NOT NULL
    GROUP BY ALL
)
SELECT column_name, coalesce(sum(n), 0)::BIGINT AS n_filled, count(x) AS n_distinct,
    first(x ORDER BY n DESC, x) AS top_value, nullif(max(n), 0) AS top_count
FROM (SELECT unnest(['name', 'sex', 'ticket', 'cabin', 'embarked']) AS column_name) LEFT JOIN counts USING (column_name)
GROUP BY column_name
