WITH errors AS (
    SELECT unnest([-1, hour(pickup_datetime)::INT]) AS pickup_hour,
        ln(1 + total_travel_time) - ln(1 + trip_duration) AS miss
    FROM trips JOIN (SELECT DISTINCT * FROM trip_routes) USING (id)
    WHERE trip_duration >= 0 AND total_travel_time >= 0
)
SELECT pickup_hour, count(*) AS n_trips, sqrt(avg(miss * miss)) AS rmsle FROM errors GROUP BY pickup_hour
