WITH applicants AS (
    SELECT * FROM applications
    WHERE code_gender IS DISTINCT FROM 'XNA'
      AND name_income_type IS DISTINCT FROM 'Maternity leave'
      AND name_family_status IS DISTINCT FROM 'Unknown'
), lists AS (
    SELECT sk_id_curr,
        [*COLUMNS('flag_document_')] AS documents,
        [flag_mobil, flag_emp_phone, flag_work_phone, flag_cont_mobile, flag_phone, flag_email] AS contacts,
        [ext_source_1, ext_source_2, ext_source_3] AS scores
    FROM applicants
)
SELECT sk_id_curr,
    list_avg(documents) AS doc_mean,
    if(list_count(documents) < 4, NULL, coalesce(list_kurtosis(documents), 0)) AS doc_kurt,
    coalesce(list_sum(contacts), 0)::DOUBLE AS contact_sum,
    if(list_count(contacts) < 4, NULL, coalesce(list_kurtosis(contacts), 0)) AS contact_kurt,
    list_avg(scores) AS ext_mean,
    list_product(scores) AS ext_prod,
    list_min(scores) AS ext_min,
    list_max(scores) AS ext_max,
    coalesce(list_stddev_samp(scores), avg(list_stddev_samp(scores)) OVER ()) AS ext_std,
    list_median(scores) AS ext_median,
    list_avg([abs(score - list_avg(scores)) FOR score IN scores]) AS ext_mad
FROM lists
