SELECT sk_id_curr,
    max(months_balance) AS pos_months_balance_max, avg(months_balance) AS pos_months_balance_mean,
    max(sk_dpd) AS pos_sk_dpd_max, avg(sk_dpd) AS pos_sk_dpd_mean,
    max(sk_dpd_def) AS pos_sk_dpd_def_max, avg(sk_dpd_def) AS pos_sk_dpd_def_mean,
    max(progressed) AS pos_progressed_max, avg(progressed) AS pos_progressed_mean, count(*) AS pos_count
FROM (
    SELECT *, if(cnt_instalment_future <= 60 AND cnt_instalment > cnt_instalment_future, 1, 0) AS progressed
    FROM pos_balances
)
GROUP BY sk_id_curr
