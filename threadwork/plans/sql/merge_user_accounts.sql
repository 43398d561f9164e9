-- Rows changed by merging accounts whose names differ only by case or surrounding spaces.
WITH u AS (SELECT DISTINCT id, last_logged_in_at, lower(trim(username, ' ')) AS folded FROM forum_users
           WHERE trim(username, ' ') <> ''),
g AS (SELECT folded, min(id) AS kept, max(last_logged_in_at) AS latest FROM u GROUP BY folded HAVING count(*) > 1),
a AS (SELECT u.id, u.last_logged_in_at, g.kept, g.latest FROM u JOIN g USING (folded)),
v AS (SELECT v.id, v.user_id, a.kept, row_number() OVER (PARTITION BY a.kept, v.post_id ORDER BY v.id) AS place
      FROM forum_votes v JOIN a ON a.id = v.user_id)
SELECT 'users' AS table_name, id, CASE WHEN id <> kept THEN 'removed' ELSE 'updated' END AS change,
       kept AS kept_user_id
FROM a WHERE id <> kept OR last_logged_in_at IS DISTINCT FROM latest
UNION ALL SELECT 'topics', t.id, 'updated', a.kept FROM forum_topics t JOIN a ON a.id = t.creator_user_id
WHERE a.id <> a.kept
UNION ALL SELECT 'posts', p.id, 'updated', a.kept FROM forum_posts p JOIN a ON a.id = p.user_id WHERE a.id <> a.kept
UNION ALL SELECT 'comments', c.id, 'updated', a.kept FROM forum_comments c JOIN a ON a.id = c.user_id
WHERE a.id <> a.kept
UNION ALL SELECT 'votes', id, CASE WHEN place > 1 THEN 'removed' ELSE 'updated' END, kept
FROM v WHERE place > 1 OR user_id <> kept
