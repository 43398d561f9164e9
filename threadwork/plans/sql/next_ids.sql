-- Next post and comment ids after migration.
WITH {legacy_ctes}
SELECT 'posts' AS table_name, CAST(coalesce(max(id) + 1, 2) AS BIGINT) AS next_id FROM posts
UNION ALL
SELECT 'comments', CAST(coalesce(max(id) + 1, 2) AS BIGINT) FROM comments
