WITH words AS (
    SELECT split, id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+')) AS term FROM gene_variants
), counts AS (
    SELECT split, id, term, count(*) AS term_count
    FROM words
    WHERE term NOT IN ('a', 'and', 'are', 'as', 'by', 'for', 'from', 'in', 'is', 'not',
                       'of', 'or', 'that', 'the', 'this', 'to', 'was', 'we', 'were', 'with')
    GROUP BY ALL
)
SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_index, count(*) AS n_documents,
    sum(term_count)::BIGINT AS n_occurrences
FROM counts
WHERE split = 'train'
GROUP BY term
