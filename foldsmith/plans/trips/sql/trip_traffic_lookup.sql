WITH keyed AS (
    SELECT id, pickup_datetime::DATE AS day, hour(pickup_datetime) AS hour,
        if(trip_duration >= 0, 1, NULL) AS labelled,
        round_even(pickup_latitude * 1000, 0)::BIGINT || ',' || round_even(pickup_longitude * 1000, 0)::BIGINT AS start,
        round_even(dropoff_latitude * 1000, 0)::BIGINT || ',' || round_even(dropoff_longitude * 1000, 0)::BIGINT
            AS finish,
        1000 * 2 * 6371 * asin(sqrt(least(1,
            sin(radians(dropoff_latitude - pickup_latitude) / 2) ** 2 + cos(radians(pickup_latitude))
            * cos(radians(dropoff_latitude)) * sin(radians(dropoff_longitude - pickup_longitude) / 2) ** 2)))
            / if(trip_duration > 0, trip_duration, NULL) AS speed
    FROM trips
)
SELECT id, avg(speed) OVER (PARTITION BY day) AS date_speed, avg(speed) OVER (PARTITION BY hour) AS hour_speed,
    if(count(labelled) OVER slot >= 100, count(labelled) OVER slot, NULL) AS slot_trips,
    if(count(labelled) OVER slot >= 100, avg(speed) OVER slot, NULL) AS slot_speed,
    if(count(labelled) OVER starts >= 100, count(labelled) OVER starts, NULL) AS pickup_cell_trips,
    if(count(labelled) OVER starts >= 100, avg(speed) OVER starts, NULL) AS pickup_cell_speed,
    if(count(labelled) OVER finishes >= 100, count(labelled) OVER finishes, NULL) AS dropoff_cell_trips,
    if(count(labelled) OVER finishes >= 100, avg(speed) OVER finishes, NULL) AS dropoff_cell_speed
FROM keyed
WINDOW slot AS (PARTITION BY day, hour), starts AS (PARTITION BY start), finishes AS (PARTITION BY finish)
