-- The words that each source should give: shares of the corpus by weights 5, 2, 1, where no source gives more than
-- three times what it has. Each pass caps the sources that are over, and shares out the rest again.
WITH RECURSIVE sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
), sources AS (
    SELECT source, CAST(sum(size) AS BIGINT) AS source_size,
        [5, 2, 1][1 + (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3] AS weight
    FROM sized
    GROUP BY source
), passes(pass, words_per_weight) AS (
    SELECT 0, CAST(0 AS DOUBLE)
    UNION ALL
    SELECT pass + 1,
        (sum(source_size) - sum(if(3 * source_size < words_per_weight * weight, 3 * source_size, 0)))
            / sum(if(3 * source_size < words_per_weight * weight, 0, weight))
    FROM passes, sources
    GROUP BY pass
    HAVING pass <= count(*)
)
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(words_per_weight) FROM passes)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
