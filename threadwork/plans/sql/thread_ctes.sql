-- Shared definitions: every comment's walk up its parent links, bounded by the comment count.
walk AS (
  WITH RECURSIVE w(id, cur, n) AS (
    SELECT id, id, 1 FROM forum_comments
    UNION ALL
    SELECT w.id, c.parent_comment_id, w.n + 1
    FROM w JOIN forum_comments c ON c.id = w.cur
    WHERE c.parent_comment_id IS NOT NULL AND w.n <= (SELECT count(*) FROM forum_comments))
  SELECT * FROM w),
depths AS (
  SELECT c.id, c.post_id, r.cur AS root_id, CAST(r.n AS INTEGER) AS depth
  FROM forum_comments c
  LEFT JOIN (SELECT w.id, w.cur, w.n FROM walk w
             JOIN forum_comments x ON x.id = w.cur AND x.parent_comment_id IS NULL) r ON r.id = c.id)
