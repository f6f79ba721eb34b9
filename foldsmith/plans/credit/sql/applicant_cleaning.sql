WITH applicants AS (
    SELECT * FROM applications
    WHERE code_gender IS DISTINCT FROM 'XNA'
      AND name_income_type IS DISTINCT FROM 'Maternity leave'
      AND name_family_status IS DISTINCT FROM 'Unknown'
), with_cars AS (
    SELECT * REPLACE (if(flag_own_car = 'N', 0, own_car_age) AS own_car_age) FROM applicants
)
SELECT sk_id_curr, target, if(target IS NULL, 'test', 'train') AS origin,
    (len(cells) - list_count(cells))::INT AS num_missing,
    if(own_car_age <= 80, own_car_age, NULL) AS own_car_age,
    nullif(days_employed, 365243) AS days_employed,
    if(region_rating_client_w_city >= 0, region_rating_client_w_city, NULL) AS region_rating_client_w_city,
    if(amt_income_total <= 1e8, amt_income_total, NULL) AS amt_income_total,
    if(amt_req_credit_bureau_qrt <= 10, amt_req_credit_bureau_qrt, NULL) AS amt_req_credit_bureau_qrt,
    if(obs_30_cnt_social_circle <= 40, obs_30_cnt_social_circle, NULL) AS obs_30_cnt_social_circle
FROM (SELECT *, [UNPACK(COLUMNS(* EXCLUDE (target))::VARCHAR)] AS cells FROM with_cars)
