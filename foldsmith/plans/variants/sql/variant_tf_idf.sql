WITH words AS (
    SELECT split, id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+')) AS term FROM gene_variants
), counts AS (
    SELECT split, id, term, count(*) AS term_count
    FROM words
    WHERE term NOT IN ('a', 'and', 'are', 'as', 'by', 'for', 'from', 'in', 'is', 'not',
                       'of', 'or', 'that', 'the', 'this', 'to', 'was', 'we', 'were', 'with')
    GROUP BY ALL
), rarities AS (
    SELECT term, ln((1 + (SELECT count(*) FROM gene_variants WHERE split = 'train')) / (1 + count(*))) + 1 AS idf
    FROM counts WHERE split = 'train' GROUP BY term
)
SELECT split, id, term, term_count,
    term_count * idf / sqrt(sum((term_count * idf) ** 2) OVER (PARTITION BY split, id)) AS weight
FROM counts JOIN rarities USING (term)
