WITH commonest AS (
    SELECT embarked FROM passengers WHERE survived IS NOT NULL AND embarked IS NOT NULL
    GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1
), filled AS (
    SELECT * REPLACE (
        coalesce(age, trunc(median(age) OVER (PARTITION BY survived IS NULL, sex, pclass))) AS age,
        coalesce(fare, median(fare) OVER (PARTITION BY survived IS NULL)) AS fare,
        coalesce(embarked, (FROM commonest)) AS embarked),
        regexp_extract(name, ' ([A-Za-z]+)\.', 1) AS title
    FROM passengers
)
SELECT passenger_id, pclass, list_position(['male', 'female'], sex) - 1 AS sex_code,
    CASE WHEN title = 'Mr' THEN 1 WHEN title IN ('Miss', 'Mlle', 'Ms') THEN 2 WHEN title IN ('Mrs', 'Mme') THEN 3
         WHEN title = 'Master' THEN 4
         WHEN title IN ('Lady', 'Countess', 'Capt', 'Col', 'Don', 'Dr', 'Major', 'Rev', 'Sir', 'Jonkheer', 'Dona')
         THEN 5 ELSE 0 END AS title_code,
    if(age > 0 AND age <= 100, len([edge FOR edge IN [6, 12, 18, 25, 35, 60] IF edge < age]), NULL)::INT AS age_band,
    if(fare > -0.05 AND fare <= 512.33, len([edge FOR edge IN [7.854, 10.5, 21.679, 39.688] IF edge < fare]), NULL)::INT
        AS fare_band,
    list_position(['S', 'C', 'Q'], embarked) - 1 AS port_code, (sibsp = 0 AND parch = 0)::INT AS is_alone
FROM filled
