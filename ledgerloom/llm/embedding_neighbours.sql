WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda part: isfinite(part))) = len(embedding)
        AND len(list_filter(embedding, lambda part: part != 0)) > 0
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id,
        list_dot_product(query.vector, other.vector)
            / sqrt(list_dot_product(query.vector, query.vector))
            / sqrt(list_dot_product(other.vector, other.vector)) AS score
    FROM usable query JOIN usable other ON len(query.vector) = len(other.vector) AND query.vec_id != other.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
