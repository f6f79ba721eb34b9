WITH folded AS (
    SELECT sk_id_curr, target, organization_type, unnest(range(5)) AS model,
        if(target IS NULL, NULL, (('0x' || md5('1001:' || sk_id_curr)[:8])::BIGINT % 5)::INT) AS fold
    FROM applications
), predictions AS (
    SELECT *, coalesce(
        avg(target) FILTER (fold != model AND organization_type IS NOT NULL)
            OVER (PARTITION BY model, organization_type),
        avg(target) FILTER (fold != model) OVER (PARTITION BY model)) AS prediction
    FROM folded
)
SELECT sk_id_curr, fold, avg(prediction) AS score
FROM predictions
WHERE fold IS NULL OR fold = model
GROUP BY ALL
