WITH points AS (
    SELECT true AS is_pickup, pickup_latitude AS latitude, pickup_longitude AS longitude FROM trips
    UNION ALL
    SELECT false, dropoff_latitude, dropoff_longitude FROM trips
)
SELECT round_even(latitude * 1000, 0)::BIGINT AS lat_cell, round_even(longitude * 1000, 0)::BIGINT AS lng_cell,
    count(*) FILTER (is_pickup) AS n_pickups, count(*) FILTER (NOT is_pickup) AS n_dropoffs, count(*) AS n_points
FROM points
WHERE longitude BETWEEN -74.03 AND -73.75 AND latitude BETWEEN 40.63 AND 40.85
GROUP BY lat_cell, lng_cell
