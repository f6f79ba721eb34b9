WITH payments AS (
    SELECT sk_id_curr, amt_instalment AS owed, amt_payment AS paid,
        if(num_instalment_version <= 70, num_instalment_version, NULL) AS version,
        if(days_entry_payment >= -4000, days_entry_payment, NULL) AS paid_on,
        paid / nullif(owed, 0) AS share, owed - paid AS shortfall, paid_on - days_instalment AS delay,
        if(delay > 0, delay, 0) AS late, if(delay < 0, -delay, 0) AS early,
        if(num_instalment_number = 100, 1, 0)::DOUBLE AS ins2,
        if(3 * days_instalment > 50 * num_instalment_number - 11500, 1, 0)::DOUBLE AS ins3
    FROM installment_payments
)
SELECT sk_id_curr, count(DISTINCT version) AS instal_versions,
    max(late) AS instal_dpd_max, avg(late) AS instal_dpd_mean, sum(late) AS instal_dpd_sum,
    max(early) AS instal_dbd_max, avg(early) AS instal_dbd_mean, sum(early) AS instal_dbd_sum,
    avg(share) AS instal_payment_perc_mean, var_samp(share) AS instal_payment_perc_var,
    avg(shortfall) AS instal_payment_diff_mean, var_samp(shortfall) AS instal_payment_diff_var,
    max(owed) AS instal_amt_instalment_max, avg(owed) AS instal_amt_instalment_mean,
    coalesce(sum(owed), 0) AS instal_amt_instalment_sum,
    min(paid) AS instal_amt_payment_min, max(paid) AS instal_amt_payment_max,
    avg(paid) AS instal_amt_payment_mean, coalesce(sum(paid), 0) AS instal_amt_payment_sum,
    max(paid_on) AS instal_days_entry_payment_max, avg(paid_on) AS instal_days_entry_payment_mean,
    coalesce(sum(paid_on), 0) AS instal_days_entry_payment_sum,
    max(delay) AS instal_ins1_max, avg(delay) AS instal_ins1_mean,
    max(ins2) AS instal_ins2_max, avg(ins2) AS instal_ins2_mean,
    max(ins3) AS instal_ins3_max, avg(ins3) AS instal_ins3_mean, count(*) AS instal_count
FROM payments
GROUP BY sk_id_curr
