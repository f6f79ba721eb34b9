WITH loans AS (
    SELECT * FROM bureau_loans
    WHERE NOT coalesce(days_enddate_fact >= -10000 AND days_enddate_fact < days_credit, false)
), clean AS (
    SELECT * REPLACE (
        if(amt_annuity <= 8e7, amt_annuity, NULL) AS amt_annuity,
        if(amt_credit_max_overdue <= 8e7, amt_credit_max_overdue, NULL) AS amt_credit_max_overdue,
        if(amt_credit_sum <= 3e8, amt_credit_sum, NULL) AS amt_credit_sum,
        if(amt_credit_sum_debt <= 1e8, amt_credit_sum_debt, NULL) AS amt_credit_sum_debt,
        if(days_enddate_fact >= -10000, days_enddate_fact, NULL) AS days_enddate_fact,
        if(days_credit_enddate >= -10000, days_credit_enddate, NULL) AS days_credit_enddate,
        if(days_credit_update BETWEEN -40000 AND 0, days_credit_update, NULL) AS days_credit_update)
    FROM loans
), measured AS (
    SELECT * EXCLUDE (sk_id_bureau, credit_active, credit_currency, credit_type, days_enddate_fact),
        unnest(['buro', CASE credit_active WHEN 'Active' THEN 'active' WHEN 'Closed' THEN 'closed' END]) AS segment,
        amt_credit_sum - amt_credit_sum_debt AS bureau1, amt_credit_sum - amt_credit_sum_limit AS bureau2,
        amt_credit_sum - amt_credit_sum_overdue AS bureau3, days_credit - credit_day_overdue AS bureau4,
        days_credit - days_credit_enddate AS bureau5, days_credit - days_enddate_fact AS bureau6,
        days_credit_enddate - days_enddate_fact AS bureau7, days_credit_update - days_credit_enddate AS bureau8
    FROM clean
)
SELECT sk_id_curr, segment, measure,
    if(measure IN ('days_credit', 'days_credit_enddate'), min(x), NULL) AS stat_min,
    if(measure IN ('days_credit_update', 'amt_credit_sum', 'amt_credit_sum_limit', 'cnt_credit_prolong'),
        NULL, max(x)) AS stat_max,
    if(measure = 'cnt_credit_prolong', NULL, avg(x)) AS stat_mean,
    if(measure IN ('amt_credit_sum', 'amt_credit_sum_limit', 'amt_credit_sum_debt', 'cnt_credit_prolong'),
        coalesce(sum(x), 0), NULL) AS stat_sum,
    if(measure = 'days_credit', var_samp(x), NULL) AS stat_var
FROM measured UNPIVOT INCLUDE NULLS (x FOR measure IN (COLUMNS(* EXCLUDE (sk_id_curr, segment))))
WHERE segment IS NOT NULL
GROUP BY sk_id_curr, segment, measure
