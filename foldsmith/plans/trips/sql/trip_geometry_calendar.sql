WITH measured AS (
    SELECT *, radians(pickup_latitude) AS here, radians(dropoff_latitude) AS there,
        radians(dropoff_longitude - pickup_longitude) AS turn, if(trip_duration > 0, trip_duration, NULL) AS seconds,
        2 * 6371 * asin(sqrt(least(1,
            sin(radians(dropoff_latitude - pickup_latitude) / 2) ** 2 + cos(radians(pickup_latitude))
            * cos(radians(dropoff_latitude)) * sin(radians(dropoff_longitude - pickup_longitude) / 2) ** 2)))
            AS haversine_km,
        2 * 6371 * asin(sqrt(least(1,
            sin(radians(pickup_latitude - pickup_latitude) / 2) ** 2 + cos(radians(pickup_latitude))
            * cos(radians(pickup_latitude)) * sin(radians(dropoff_longitude - pickup_longitude) / 2) ** 2)))
        + 2 * 6371 * asin(sqrt(least(1,
            sin(radians(dropoff_latitude - pickup_latitude) / 2) ** 2 + cos(radians(pickup_latitude))
            * cos(radians(dropoff_latitude)) * sin(radians(pickup_longitude - pickup_longitude) / 2) ** 2)))
            AS manhattan_km
    FROM trips
)
SELECT id, haversine_km, manhattan_km,
    degrees(atan2(sin(turn) * cos(there), cos(here) * sin(there) - sin(here) * cos(there) * cos(turn))) AS bearing,
    (pickup_latitude + dropoff_latitude) / 2 AS center_latitude,
    (pickup_longitude + dropoff_longitude) / 2 AS center_longitude,
    1000 * haversine_km / seconds AS speed_h, 1000 * manhattan_km / seconds AS speed_m,
    month(pickup_datetime)::INT AS pickup_month, week(pickup_datetime)::INT AS pickup_week,
    day(pickup_datetime)::INT AS pickup_day, (isodow(pickup_datetime) - 1)::INT AS pickup_weekday,
    hour(pickup_datetime)::INT AS pickup_hour
FROM measured
