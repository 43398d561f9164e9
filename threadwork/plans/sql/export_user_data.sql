-- Every forum row of users for whom a delete request exists.
WITH u AS (SELECT DISTINCT * FROM forum_users
           WHERE id IN (SELECT entity_id FROM delete_requests WHERE entity = 'user'))
SELECT id AS user_id, 'users' AS table_name, id, username AS name, last_logged_in_at,
       CAST(NULL AS BIGINT) AS post_id, NULL AS title, NULL AS url, NULL AS text_content,
       CAST(NULL AS SMALLINT) AS vote FROM u
UNION ALL SELECT creator_user_id, 'topics', id, name, NULL, NULL, NULL, NULL, description, NULL
FROM forum_topics WHERE creator_user_id IN (SELECT id FROM u)
UNION ALL SELECT user_id, 'posts', id, NULL, NULL, NULL, title, url, text_content, NULL
FROM forum_posts WHERE user_id IN (SELECT id FROM u)
UNION ALL SELECT user_id, 'comments', id, NULL, NULL, post_id, NULL, NULL, text_content, NULL
FROM forum_comments WHERE user_id IN (SELECT id FROM u)
UNION ALL SELECT user_id, 'votes', id, NULL, NULL, post_id, NULL, NULL, NULL, vote
FROM forum_votes WHERE user_id IN (SELECT id FROM u)
