WITH applicants AS (
    SELECT * FROM applications
    WHERE code_gender IS DISTINCT FROM 'XNA'
      AND name_income_type IS DISTINCT FROM 'Maternity leave'
      AND name_family_status IS DISTINCT FROM 'Unknown'
), cells AS (
    SELECT sk_id_curr, unnest(range(7)) AS place, unnest([
        'name_contract_type_' || name_contract_type, 'name_type_suite_' || name_type_suite,
        'name_income_type_' || name_income_type, 'name_education_type_' || name_education_type,
        'name_family_status_' || name_family_status, 'occupation_type_' || occupation_type,
        'organization_type_' || organization_type]) AS name
    FROM applicants
), hot AS (
    SELECT *, (dense_rank() OVER (ORDER BY place, name) - 1)::INT AS code FROM cells WHERE name IS NOT NULL
), lists AS (
    SELECT sk_id_curr, list(code ORDER BY code) AS codes, list(name ORDER BY code) AS names FROM hot GROUP BY ALL
)
SELECT sk_id_curr, (SELECT count(DISTINCT code) FROM hot)::INT AS n_indicators,
    coalesce(codes, []) AS hot_positions, coalesce(names, []) AS hot_names
FROM applicants LEFT JOIN lists USING (sk_id_curr)
