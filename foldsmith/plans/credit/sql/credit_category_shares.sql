WITH loans AS (
    SELECT * FROM bureau_loans
    WHERE NOT coalesce(days_enddate_fact >= -10000 AND days_enddate_fact < days_credit, false)
), cells AS (
    SELECT sk_id_curr, 'buro' AS block, attribute, category
    FROM loans UNPIVOT INCLUDE NULLS (category FOR attribute IN (credit_active, credit_type))
    UNION ALL
    SELECT sk_id_curr, 'prev', attribute, category
    FROM previous_applications
        UNPIVOT INCLUDE NULLS (category FOR attribute IN (COLUMNS('^(name|code|weekday|flag|channel|product)_')))
    UNION ALL
    SELECT sk_id_curr, 'pos', 'name_contract_status', name_contract_status FROM pos_balances
    UNION ALL
    SELECT sk_id_curr, 'cc', 'name_contract_status', name_contract_status FROM card_balances
)
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY sk_id_curr, block, attribute) AS share
FROM (SELECT *, count(*) AS n_rows FROM cells GROUP BY ALL)
QUALIFY share IS NOT NULL AND (block != 'buro' OR category IS NOT NULL)
