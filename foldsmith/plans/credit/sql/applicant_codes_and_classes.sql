WITH applicants AS (
    SELECT * FROM applications
    WHERE code_gender IS DISTINCT FROM 'XNA'
      AND name_income_type IS DISTINCT FROM 'Maternity leave'
      AND name_family_status IS DISTINCT FROM 'Unknown'
), seen AS (
    SELECT *,
        min((target IS NULL, sk_id_curr)) OVER (PARTITION BY code_gender) AS gender_seen,
        min((target IS NULL, sk_id_curr)) OVER (PARTITION BY flag_own_car) AS car_seen,
        min((target IS NULL, sk_id_curr)) OVER (PARTITION BY flag_own_realty) AS realty_seen
    FROM applicants
)
SELECT sk_id_curr,
    if(code_gender IS NULL, -1, dense_rank() OVER (ORDER BY code_gender IS NULL, gender_seen) - 1)::INT
        AS gender_code,
    if(flag_own_car IS NULL, -1, dense_rank() OVER (ORDER BY flag_own_car IS NULL, car_seen) - 1)::INT
        AS car_code,
    if(flag_own_realty IS NULL, -1, dense_rank() OVER (ORDER BY flag_own_realty IS NULL, realty_seen) - 1)::INT
        AS realty_code,
    if(name_education_type IN ('Academic degree', 'Higher education')
        AND occupation_type IN ('Accountants', 'Core staff', 'HR staff', 'High skill tech staff', 'IT staff',
                                'Managers', 'Medicine staff', 'Private service staff'), 1, 0) AS high_class,
    if(name_education_type IN ('Lower secondary', 'Secondary / secondary special')
        AND occupation_type IN ('Cleaning staff', 'Cooking staff', 'Drivers', 'Laborers', 'Low-skill Laborers',
                                'Security staff', 'Waiters/barmen staff'), 1, 0) AS low_class
FROM seen
