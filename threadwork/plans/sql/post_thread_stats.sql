-- Per post: comments, top-level comments, deepest depth.
WITH {thread_ctes}
SELECT p.id AS post_id, count(c.id) AS comments,
       count(c.id) FILTER (WHERE c.parent_comment_id IS NULL) AS top_level,
       max(d.depth) AS max_depth
FROM forum_posts p
LEFT JOIN forum_comments c ON c.post_id = p.id
LEFT JOIN depths d ON d.id = c.id
GROUP BY p.id
