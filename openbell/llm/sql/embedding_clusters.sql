WITH RECURSIVE points AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)::BIGINT) AS point
    FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
),
rounds (round_no, cluster, centroid) AS (
    SELECT 0, (row_number() OVER (ORDER BY sha256('1:' || vec_id)) - 1)::INTEGER AS cluster, point
    FROM points
    QUALIFY cluster < 16
    UNION ALL
    SELECT
        round_no + 1,
        cluster,
        CASE WHEN members IS NULL THEN centroid ELSE list_transform(
            range(1, 65), lambda axis: floor(list_sum([member[axis] FOR member IN members]) / len(members))::BIGINT
        ) END
    FROM (
        SELECT round_no, cluster, centroid, list(point) FILTER (place = 1) AS members
        FROM (
            SELECT *, row_number() OVER (
                PARTITION BY vec_id
                ORDER BY list_sum([(x - centroid[axis]) * (x - centroid[axis]) FOR x, axis IN point]), cluster
            ) AS place
            FROM rounds, points
        )
        GROUP BY ALL
    )
    WHERE round_no < 3
),
assigned AS (
    SELECT *, list_sum([(x - centroid[axis]) * (x - centroid[axis]) FOR x, axis IN point]) AS distance
    FROM rounds, points
    WHERE round_no = 3
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)
SELECT
    vec_id,
    cluster,
    distance::BIGINT AS distance,
    (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
    (sum(distance) OVER ())::BIGINT AS inertia,
    sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM assigned
