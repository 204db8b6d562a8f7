WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
)
SELECT asking.vec_id AS query_id,
    CAST(row_number() OVER (
        PARTITION BY asking.vec_id
        ORDER BY list_inner_product(asking.vector, other.vector) DESC, other.vec_id
    ) AS INTEGER) AS rank,
    other.vec_id,
    CAST(list_inner_product(asking.vector, other.vector) AS BIGINT) AS score
FROM vectors asking JOIN vectors other ON asking.vec_id <> other.vec_id
WHERE asking.vec_id % 50 = 0
QUALIFY rank <= 5
