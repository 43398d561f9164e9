-- Place of every comment in its thread's reading order, and of the last one beneath it.
WITH RECURSIVE paths(id, root_id, path) AS (
  SELECT id, id, [id] FROM forum_comments WHERE parent_comment_id IS NULL
  UNION ALL
  SELECT c.id, p.root_id, list_append(p.path, c.id)
  FROM paths p JOIN forum_comments c ON c.parent_comment_id = p.id),
places AS (SELECT id, row_number() OVER (PARTITION BY root_id ORDER BY path) AS position FROM paths),
beneath AS (SELECT a.above AS id, max(p.position) AS last_position
            FROM (SELECT id, unnest(path) AS above FROM paths) a JOIN places p ON p.id = a.id GROUP BY a.above)
SELECT c.id, c.post_id, p.root_id, l.position, b.last_position
FROM forum_comments c LEFT JOIN paths p ON p.id = c.id LEFT JOIN places l ON l.id = c.id
LEFT JOIN beneath b ON b.id = c.id
