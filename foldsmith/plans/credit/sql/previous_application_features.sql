WITH clean AS (
    SELECT sk_id_curr, name_contract_status, amt_annuity, amt_application, amt_down_payment, amt_goods_price,
        rate_down_payment, cnt_payment, days_decision, hour_appr_process_start,
        nullif(days_first_drawing, 365243) AS first_drawing, nullif(days_first_due, 365243) AS first_due,
        nullif(days_last_due_1st_version, 365243) AS planned_last_due, nullif(days_last_due, 365243) AS last_due,
        nullif(days_termination, 365243) AS termination,
        if(sellerplace_area <= 3500000, sellerplace_area, NULL) AS area,
        if(amt_credit <= 6000000, amt_credit, NULL) AS credit,
        amt_application / nullif(credit, 0) AS app_credit_perc
    FROM previous_applications
), measured AS (
    SELECT sk_id_curr,
        unnest(['prev', if(name_contract_status IN ('Approved', 'Refused'), lower(name_contract_status), NULL)])
            AS segment,
        app_credit_perc, cnt_payment, amt_annuity, amt_application, credit AS amt_credit, amt_down_payment,
        amt_goods_price, hour_appr_process_start, rate_down_payment, days_decision,
        len(cells) - list_count(cells) AS prev1,
        amt_application - credit AS prev2, amt_application - amt_goods_price AS prev3,
        amt_goods_price - credit AS prev4, first_drawing - first_due AS prev5, if(termination < -500, 1, 0) AS prev6
    FROM (SELECT *, [*COLUMNS(* EXCLUDE (name_contract_status))] AS cells FROM clean)
)
SELECT sk_id_curr, segment, measure,
    if(measure = 'app_credit_perc', min(x), NULL) AS stat_min,
    if(measure = 'cnt_payment', NULL, max(x)) AS stat_max,
    avg(x) AS stat_mean,
    if(measure = 'cnt_payment', coalesce(sum(x), 0), NULL) AS stat_sum,
    if(measure = 'app_credit_perc', var_samp(x), NULL) AS stat_var
FROM measured UNPIVOT INCLUDE NULLS (x FOR measure IN (COLUMNS(* EXCLUDE (sk_id_curr, segment))))
WHERE segment IS NOT NULL
GROUP BY sk_id_curr, segment, measure
