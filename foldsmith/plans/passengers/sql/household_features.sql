WITH titled AS (
    SELECT *, split_part(string_split(name, ', ')[2], '.', 1) AS written,
        CASE WHEN written IN ('Don', 'Dona', 'Major', 'Capt', 'Jonkheer', 'Rev', 'Col', 'Sir', 'Dr') THEN 'Mr'
             WHEN written IN ('Mlle', 'Ms') THEN 'Miss'
             WHEN written IN ('the Countess', 'Mme', 'Lady') THEN 'Mrs'
             ELSE written END AS title
    FROM passengers
), filled AS (
    SELECT * REPLACE (
        coalesce(age, median(age) FILTER (title IS NOT NULL) OVER (PARTITION BY title, pclass)) AS age,
        coalesce(fare, median(fare) OVER ()) AS fare)
    FROM titled
)
SELECT passenger_id, title, age, fare,
    CASE WHEN sibsp + parch = 0 THEN 'Alone' WHEN sibsp + parch <= 3 THEN 'Small' ELSE 'Big' END AS family_size,
    if(age <= 12, 1, 0) AS is_child, if(regexp_matches(ticket, '^[12P]'), 1, 0) AS high_ticket,
    if(regexp_matches(ticket, '^[AW37]'), 1, 0) AS low_ticket, if(cabin IS NOT NULL, 1, 0) AS has_cabin,
    if(fare <= 8.662, 1, 0) AS low_fare, if(fare >= 26, 1, 0) AS high_fare
FROM filled
