WITH sorted AS (
    SELECT list(length(name) ORDER BY length(name)) AS lengths,
        list(fare ORDER BY fare) FILTER (survived IS NOT NULL AND fare IS NOT NULL) AS fares,
        min(age) AS youngest, max(age) AS oldest
    FROM passengers
), edges AS (
    SELECT [[v[1 + p // 5] + (p % 5) / 5 * (v[1 + (p + 4) // 5] - v[1 + p // 5])
             FOR p IN [k * (len(v) - 1) FOR k IN [1, 2, 3, 4]]] FOR v IN [lengths::DOUBLE[], fares]] AS quantiles,
        [youngest + k * (oldest - youngest) / 5 FOR k IN [1, 2, 3, 4]] AS ages
    FROM sorted
)
SELECT passenger_id, length(name)::INT AS name_length,
    list_sum([(edge < length(name))::INT FOR edge IN quantiles[1]])::INT AS name_bin,
    list_sum([(edge < fare)::INT FOR edge IN quantiles[2]])::INT AS fare_bin,
    list_sum([(edge < age)::INT FOR edge IN ages])::INT AS age_bin
FROM passengers LEFT JOIN edges ON true
