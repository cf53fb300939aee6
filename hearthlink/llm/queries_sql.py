"""DuckDB queries over the input tables for the corpus jobs that are fully expressible in SQL."""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: TRY_CAST(floor(1024 * x::DOUBLE) AS BIGINT))
           AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
scores AS (
    SELECT asking.vec_id AS query_id, found.vec_id,
           coalesce(list_sum(list_transform(
               list_zip(asking.vector, found.vector), lambda pair: pair[1] * pair[2])), 0) AS score
    FROM vectors asking JOIN vectors found ON asking.vec_id <> found.vec_id
    WHERE asking.vec_id % 100 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score::BIGINT AS score
FROM scores QUALIFY rank <= 10"""
