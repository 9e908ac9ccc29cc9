-- Test applications encoded by the training vocabulary.
WITH cells AS {application_categories},
known AS (
    SELECT list(feature ORDER BY column_no, number, category) AS features
    FROM (SELECT DISTINCT column_name || '_' || category AS feature, column_no, number, category
          FROM cells WHERE source_file = 'train')
), held AS (
    SELECT sk_id_curr, coalesce(list(column_name || '_' || category) FILTER (category IS NOT NULL), []) AS own
    FROM application_test LEFT JOIN cells USING (sk_id_curr) GROUP BY sk_id_curr
)
SELECT sk_id_curr, [list_contains(own, feature)::INT FOR feature IN features] AS indicators,
       len([feature FOR feature IN own IF NOT list_contains(features, feature)])::INT AS unseen_values
FROM (SELECT *, (SELECT features FROM known) AS features FROM held)
