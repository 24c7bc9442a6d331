"""Brute-force DuckDB SQL reference implementations of selected queries, used to verify results in tests."""

SHINGLE_GROUPS_SQL = r"""
WITH RECURSIVE
    texts AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
        FROM documents
    ),
    starts AS (
        SELECT doc_id, words, unnest(range(1, greatest(len(words) - 3, 1) + 1)) AS start
        FROM texts WHERE len(words) > 0
    ),
    shingles AS (SELECT DISTINCT doc_id, array_to_string(words[start:start + 3], ' ') AS shingle FROM starts),
    sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    overlap AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ),
    links AS (
        SELECT one, other FROM overlap JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * common >= 85 * (a.size + b.size - common)
    ),
    reach AS (
        SELECT doc_id, doc_id AS reached FROM documents
        UNION SELECT doc_id, other FROM reach JOIN links ON reached = one
    )
SELECT doc_id, size AS n_shingles, min(reached) AS component_id FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""

_USABLE_VECTORS_CTE = """
    usable AS (
        SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
            AND len(list_filter(embedding, lambda x: x <> 0)) > 0
    )"""

EMBEDDING_GROUPS_SQL = f"""
WITH RECURSIVE {_USABLE_VECTORS_CTE},
    links AS (
        SELECT a.vec_id AS one, b.vec_id AS other FROM usable a JOIN usable b USING (label)
        WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.93
    ),
    degrees AS (SELECT vec_id, count(other) AS n_links FROM embeddings LEFT JOIN links ON vec_id = one GROUP BY vec_id),
    reach AS (
        SELECT vec_id, vec_id AS reached FROM embeddings
        UNION SELECT vec_id, other FROM reach JOIN links ON reached = one
    )
SELECT vec_id, n_links, min(reached) AS component_id, min(reached) = vec_id AS kept
FROM degrees JOIN reach USING (vec_id) GROUP BY vec_id, n_links
"""

TOP_INNER_PRODUCTS_SQL = f"""
WITH {_USABLE_VECTORS_CTE},
    scored AS (
        SELECT a.vec_id AS query_id, b.vec_id, list_inner_product(a.vector, b.vector) AS score
        FROM usable a JOIN usable b ON a.vec_id <> b.vec_id WHERE a.vec_id % 20 = 0
    )
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 20
"""

BASE_LICENCE_POSITIONS_SQL = r"""
WITH
    texts AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
        FROM documents
    ),
    phrases(label, phrase) AS (
        VALUES ('mit', 'under the mit license '), ('apache-2', 'apache license version 2 '), ('cc-by-nc', 'cc by nc ')
    ),
    runs AS (
        SELECT doc_id, start, string_agg(word || ' ', '') OVER (
            PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING
        ) AS run
        FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts)
    ),
    places AS (SELECT doc_id, start, label FROM runs JOIN phrases ON starts_with(run, phrase))
SELECT doc_id, n_words, count(start) AS n_base, min(start) AS first_word, max(start) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN places USING (doc_id) GROUP BY doc_id, n_words
"""

_ASSIGNMENT_CTE = """
    assigned_{0} AS (
        SELECT vec_id, point, cluster,
            list_sum(list_transform(point, lambda x, i: (x - centroid[i]) * (x - centroid[i])))::BIGINT AS distance
        FROM points, centroids_{0} QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
    )"""

_UPDATE_CTE = """,
    means_{0} AS (
        SELECT cluster, list(mean ORDER BY i) AS moved FROM (
            SELECT cluster, i, floor(sum(point[i]) / count(*))::BIGINT AS mean
            FROM assigned_{0}, range(1, 65) entries(i) GROUP BY ALL
        ) GROUP BY cluster
    ),
    centroids_{1} AS (
        SELECT cluster, coalesce(moved, centroid) AS centroid FROM centroids_{0} LEFT JOIN means_{0} USING (cluster)
    ),"""

CENTROID_CLUSTERS_SQL = f"""
WITH
    points AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)::BIGINT) AS point FROM embeddings
        WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
    ),
    centroids_0 AS (
        SELECT (row_number() OVER (ORDER BY sha256('1:' || vec_id)) - 1)::INT AS cluster, point AS centroid
        FROM points QUALIFY cluster < 16
    ),{''.join((_ASSIGNMENT_CTE + _UPDATE_CTE).format(number, number + 1) for number in range(3))}{_ASSIGNMENT_CTE.format(3)}
SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
    (sum(distance) OVER ())::BIGINT AS inertia, sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM assigned_3 JOIN centroids_3 USING (cluster)
"""
