WITH scores AS (
    SELECT vec_id, label, unnest(embedding)::DOUBLE AS score, unnest(range(len(embedding))) AS class
    FROM embeddings
    WHERE label BETWEEN 0 AND len(embedding) - 1 AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), shifted AS (
    SELECT *, score - max(score) OVER (PARTITION BY vec_id) AS gap,
        row_number() OVER (PARTITION BY vec_id ORDER BY score DESC, class) AS place
    FROM scores
), surprises AS (
    SELECT *, ln(sum(exp(gap)) OVER (PARTITION BY vec_id)) - gap AS surprise FROM shifted
), per_row AS (
    SELECT vec_id, label AS own, min(place) FILTER (class = label) AS place,
        min(surprise) FILTER (class = label) AS loss, avg(surprise) AS mean_loss,
        avg(1 + if(class = label, -1, 1) * exp(-surprise)) AS hinge
    FROM surprises GROUP BY vec_id, label
)
SELECT label, count(*) AS n_rows, avg((place = 1)::INT) AS accuracy, avg((place <= 3)::INT) AS top_three_accuracy,
    avg(loss) AS cross_entropy, avg(0.9 * loss + 0.1 * mean_loss) AS smoothed_entropy, avg(hinge) AS hinge
FROM (SELECT *, unnest([-1, own]) AS label FROM per_row)
GROUP BY label
