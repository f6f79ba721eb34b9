WITH applicants AS (
    SELECT * FROM applications
    WHERE code_gender IS DISTINCT FROM 'XNA'
      AND name_income_type IS DISTINCT FROM 'Maternity leave'
      AND name_family_status IS DISTINCT FROM 'Unknown'
), clean AS (
    SELECT *,
        CASE WHEN flag_own_car = 'N' THEN 0 WHEN own_car_age <= 80 THEN own_car_age END AS car,
        nullif(days_employed, 365243) AS employed,
        if(amt_income_total <= 1e8, amt_income_total, NULL) AS income
    FROM applicants
)
SELECT sk_id_curr,
    if(organization_type IS NULL, NULL, median(income) OVER (PARTITION BY organization_type)) AS income_by_org,
    employed / nullif(days_birth, 0) AS employed_to_birth,
    income / nullif(cnt_fam_members, 0) AS income_per_member,
    income / nullif(1 + cnt_children, 0) AS income_per_child,
    amt_credit / nullif(income, 0) AS credit_to_income,
    amt_annuity / nullif(income, 0) AS annuity_to_income,
    amt_credit / nullif(amt_annuity, 0) AS credit_to_annuity,
    amt_credit / nullif(amt_goods_price, 0) AS credit_to_goods,
    car / nullif(days_birth, 0) AS car_to_birth,
    car / nullif(employed, 0) AS car_to_employed,
    days_last_phone_change / nullif(days_birth, 0) AS phone_to_birth,
    days_last_phone_change / nullif(employed, 0) AS phone_to_employed
FROM clean
