WITH points AS (
    SELECT passenger_id, survived,
        [pclass, (sex = 'female')::INT, sibsp, parch, floor(coalesce(age, 0) / 10), floor(coalesce(fare, 0) / 10)] AS p
    FROM passengers
), nearest AS (
    SELECT own.passenger_id, other.passenger_id AS id, other.survived,
        round(list_distance(own.p, other.p) ** 2)::BIGINT AS squared
    FROM points own JOIN points other ON own.survived IS NULL AND other.survived IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY own.passenger_id ORDER BY squared, id) <= 3
)
SELECT passenger_id, list(id ORDER BY squared, id) AS neighbour_ids, max(squared) AS squared_distance,
    (avg(survived) > 0.5)::INT AS predicted
FROM nearest
GROUP BY passenger_id
