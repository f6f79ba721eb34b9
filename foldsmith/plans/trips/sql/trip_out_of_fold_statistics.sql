WITH keyed AS (
    SELECT id, ln(1 + if(trip_duration >= 0, trip_duration, NULL)) AS log_duration,
        if(trip_duration >= 0, (('0x' || md5('1001:' || id)[:8])::BIGINT % 5)::INT, NULL) AS fold,
        round_even(pickup_latitude * 1000, 0) AS north, round_even(pickup_longitude * 1000, 0) AS east
    FROM trips
)
SELECT id, fold, count(log_duration) OVER peers AS n_peers,
    if(n_peers >= 100, avg(log_duration) OVER peers, NULL) AS peer_log_duration
FROM keyed
WINDOW peers AS (
    PARTITION BY north, east ORDER BY fold ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP)
