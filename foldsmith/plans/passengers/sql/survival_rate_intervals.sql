SELECT embarked, pclass, sex, count(*) AS n_passengers, avg(survived) AS survival_rate,
    survival_rate - 1.96 * stddev_samp(survived) / sqrt(count(*)) AS rate_low,
    survival_rate + 1.96 * stddev_samp(survived) / sqrt(count(*)) AS rate_high
FROM passengers
WHERE survived IS NOT NULL AND embarked IS NOT NULL
GROUP BY embarked, pclass, sex
