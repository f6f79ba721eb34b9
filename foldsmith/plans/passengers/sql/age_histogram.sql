WITH ages AS (
    SELECT survived, age FROM passengers WHERE survived IS NOT NULL AND age IS NOT NULL
), ranges AS (
    SELECT survived, if(min(age) = max(age), 0.5, 0) AS margin, min(age) - margin AS lo, max(age) + margin AS hi
    FROM ages GROUP BY survived
), bins AS (
    SELECT survived, bin, lo + bin * ((hi - lo) / 20) AS low_edge, lo + (bin + 1) * ((hi - lo) / 20) AS high_edge
    FROM (SELECT *, unnest(range(20))::INT AS bin FROM ranges)
)
SELECT bins.*, count(age) AS n_passengers
FROM bins LEFT JOIN ages ON ages.survived = bins.survived AND age >= low_edge AND (age < high_edge OR bin = 19)
GROUP BY ALL
