WITH loans AS (
    SELECT * FROM bureau_loans
    WHERE NOT coalesce(days_enddate_fact >= -10000 AND days_enddate_fact < days_credit, false)
), histories AS (
    SELECT sk_id_bureau, min(months_balance) AS months_min, max(months_balance) AS months_max,
        count(*) AS months_size, min(months_balance) FILTER (status = 'C') AS closed_month,
        months_min - closed_month AS closed_to_end,
        count(*) FILTER (status IN ('1', '2', '3', '4', '5')) AS arrears_count,
        first(status ORDER BY months_balance DESC, status) FILTER (status IS NOT NULL) AS latest,
        list(status) AS statuses
    FROM bureau_balances GROUP BY sk_id_bureau
), segmented AS (
    SELECT *,
        unnest(['buro', CASE credit_active WHEN 'Active' THEN 'active' WHEN 'Closed' THEN 'closed' END]) AS segment
    FROM loans LEFT JOIN histories USING (sk_id_bureau)
), per_status AS (
    SELECT sk_id_curr, segment, code,
        coalesce(sum(len([s FOR s IN statuses IF s = code])), 0)::BIGINT AS count_sum,
        avg(len([s FOR s IN statuses IF s = code]) / months_size) AS share_mean,
        avg((latest IS NOT DISTINCT FROM code)::INT) FILTER (months_size IS NOT NULL) AS latest_mean
    FROM (SELECT *, unnest(['0', '1', '2', '3', '4', '5', 'C', 'X']) AS code FROM segmented WHERE segment = 'buro')
    GROUP BY sk_id_curr, segment, code
), arrays AS (
    SELECT sk_id_curr, segment, list(count_sum ORDER BY code) AS status_count_sum,
        list(share_mean ORDER BY code) AS status_share_mean, list(latest_mean ORDER BY code) AS status_latest_mean
    FROM per_status GROUP BY ALL
), figures AS (
    SELECT sk_id_curr, segment,
        min(months_min) AS months_min_min, max(months_min) AS months_min_max, avg(months_min) AS months_min_mean,
        max(months_max) AS months_max_max, avg(months_size) AS months_size_mean,
        coalesce(sum(months_size), 0)::BIGINT AS months_size_sum,
        min(closed_month) AS closed_month_min, max(closed_month) AS closed_month_max,
        avg(closed_month) AS closed_month_mean,
        min(closed_to_end) AS closed_to_end_min, max(closed_to_end) AS closed_to_end_max,
        avg(closed_to_end) AS closed_to_end_mean,
        coalesce(sum(arrears_count), 0)::BIGINT AS arrears_count_sum,
        avg(arrears_count / (5 * months_size)) AS arrears_ratio_mean
    FROM segmented WHERE segment IS NOT NULL GROUP BY ALL
)
SELECT * FROM figures LEFT JOIN arrays USING (sk_id_curr, segment)
