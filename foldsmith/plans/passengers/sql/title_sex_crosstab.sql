SELECT regexp_extract(name, ' ([A-Za-z]+)\.', 1) AS title, count(*) FILTER (sex = 'female') AS n_female,
    count(*) FILTER (sex = 'male') AS n_male, avg(survived) AS survival_rate
FROM passengers
WHERE survived IS NOT NULL AND title != ''
GROUP BY title
