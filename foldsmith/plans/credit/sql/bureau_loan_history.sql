SELECT sk_id_bureau, min(months_balance) AS months_min, max(months_balance) AS months_max,
    count(*) AS months_size,
    first(status ORDER BY months_balance DESC, status) FILTER (status IS NOT NULL) AS latest_status,
    min(months_balance) FILTER (status = 'C') AS closed_month,
    months_min - closed_month AS closed_to_end,
    count(*) FILTER (status = '0') AS status_0_sum, status_0_sum / months_size AS status_0_mean,
    count(*) FILTER (status = '1') AS status_1_sum, status_1_sum / months_size AS status_1_mean,
    count(*) FILTER (status = '2') AS status_2_sum, status_2_sum / months_size AS status_2_mean,
    count(*) FILTER (status = '3') AS status_3_sum, status_3_sum / months_size AS status_3_mean,
    count(*) FILTER (status = '4') AS status_4_sum, status_4_sum / months_size AS status_4_mean,
    count(*) FILTER (status = '5') AS status_5_sum, status_5_sum / months_size AS status_5_mean,
    count(*) FILTER (status = 'C') AS status_c_sum, status_c_sum / months_size AS status_c_mean,
    count(*) FILTER (status = 'X') AS status_x_sum, status_x_sum / months_size AS status_x_mean,
    count(*) FILTER (status IN ('1', '2', '3', '4', '5')) AS arrears_count,
    arrears_count / months_size / 5 AS arrears_ratio
FROM bureau_balances
GROUP BY sk_id_bureau
