WITH clean AS (
    SELECT * EXCLUDE (sk_id_prev, name_contract_status) REPLACE (
        if(amt_payment_current <= 4e6, amt_payment_current, NULL) AS amt_payment_current,
        if(amt_credit_limit_actual <= 1e6, amt_credit_limit_actual, NULL) AS amt_credit_limit_actual)
    FROM card_balances
), measured AS (
    SELECT * EXCLUDE (cells), len(cells) - list_count(cells) AS cc1,
        sk_dpd - months_balance AS cc2, sk_dpd_def - months_balance AS cc3, sk_dpd - sk_dpd_def AS cc4,
        amt_total_receivable - amt_recivable AS cc5, amt_total_receivable - amt_receivable_principal AS cc6,
        amt_recivable - amt_receivable_principal AS cc7, amt_balance - amt_recivable AS cc8,
        amt_balance - amt_receivable_principal AS cc9, amt_balance - amt_total_receivable AS cc10,
        amt_drawings_current - amt_drawings_atm_current AS cc11,
        amt_drawings_current - amt_drawings_other_current AS cc12,
        amt_drawings_current - amt_drawings_pos_current AS cc13
    FROM (SELECT *, [*COLUMNS(*)] AS cells FROM clean)
)
SELECT sk_id_curr, measure, max(x) AS stat_max, avg(x) AS stat_mean, coalesce(sum(x), 0) AS stat_sum,
    var_samp(x) AS stat_var, count(*) AS cc_count
FROM measured UNPIVOT INCLUDE NULLS (x FOR measure IN (COLUMNS(* EXCLUDE (sk_id_curr))))
GROUP BY sk_id_curr, measure
