WITH applicants AS (
    SELECT * FROM applications
    WHERE code_gender IS DISTINCT FROM 'XNA'
      AND name_income_type IS DISTINCT FROM 'Maternity leave'
      AND name_family_status IS DISTINCT FROM 'Unknown'
), line AS (
    SELECT regr_slope(days_employed, days_birth) AS slope, regr_intercept(days_employed, days_birth) AS intercept
    FROM applicants WHERE days_employed < 0 HAVING count(DISTINCT days_birth) > 1
)
SELECT sk_id_curr, coalesce(days_employed >= 0, false) AS replaced,
    if(days_employed >= 0, intercept + slope * days_birth, days_employed) AS days_employed
FROM applicants LEFT JOIN line ON true
