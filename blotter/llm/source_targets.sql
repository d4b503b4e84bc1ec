-- The sizes and targets of source_mix, for DuckDB. Sources fill up in the order of their limit per unit of weight.
WITH sizes AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
), sources AS (
    SELECT source, CAST(sum(size) AS BIGINT) AS source_size,
           [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sizes
    GROUP BY source
), levels AS (
    SELECT *, (1.5 * sum(source_size) OVER () - 2 * coalesce(sum(source_size) OVER fuller, 0))
              / (sum(weight) OVER () - coalesce(sum(weight) OVER fuller, 0)) AS per_weight
    FROM sources
    WINDOW fuller AS (ORDER BY source_size / weight, source ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT doc_id, size, source_size, least(2 * source_size, weight * (SELECT max(per_weight) FROM levels)) AS target
FROM sizes
JOIN levels ON sizes.source IS NOT DISTINCT FROM levels.source
