WITH applicants AS (
    SELECT * FROM applications
    WHERE code_gender IS DISTINCT FROM 'XNA'
      AND name_income_type IS DISTINCT FROM 'Maternity leave'
      AND name_family_status IS DISTINCT FROM 'Unknown'
), loans AS (
    SELECT * FROM bureau_loans
    WHERE NOT coalesce(days_enddate_fact >= -10000 AND days_enddate_fact < days_credit, false)
), bureau AS (
    SELECT sk_id_curr, avg(days_credit) AS buro_days_credit_mean, coalesce(sum(n), 0)::BIGINT AS buro_months_size_sum
    FROM loans LEFT JOIN (SELECT sk_id_bureau, count(*) AS n FROM bureau_balances GROUP BY ALL) USING (sk_id_bureau)
    GROUP BY ALL
), previous AS (
    SELECT sk_id_curr, avg(amt_application) AS prev_amt_application_mean,
        avg(amt_application) FILTER (name_contract_status = 'Refused') AS refused_amt_application_mean
    FROM previous_applications GROUP BY ALL
), pos AS (
    SELECT sk_id_curr, count(*) AS pos_count FROM pos_balances GROUP BY ALL
), payments AS (
    SELECT sk_id_curr, count(*) AS instal_count, avg(amt_payment) AS instal_amt_payment_mean
    FROM installment_payments GROUP BY ALL
), cards AS (
    SELECT sk_id_curr, count(*) AS cc_count, max(amt_balance) AS cc_amt_balance_max FROM card_balances GROUP BY ALL
)
SELECT sk_id_curr, target, amt_credit / nullif(amt_annuity, 0) AS credit_to_annuity, buro_days_credit_mean,
    buro_months_size_sum, prev_amt_application_mean, refused_amt_application_mean, pos_count, instal_count,
    cc_count, instal_amt_payment_mean, cc_amt_balance_max
FROM applicants
    LEFT JOIN bureau USING (sk_id_curr) LEFT JOIN previous USING (sk_id_curr) LEFT JOIN pos USING (sk_id_curr)
    LEFT JOIN payments USING (sk_id_curr) LEFT JOIN cards USING (sk_id_curr)
