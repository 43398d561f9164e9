-- Number of other comments whose parent walk passes through each comment.
WITH {thread_ctes},
pairs AS (SELECT DISTINCT id, cur FROM walk WHERE cur <> id)
SELECT c.id, count(p.id) AS descendants
FROM forum_comments c LEFT JOIN pairs p ON p.cur = c.id
GROUP BY c.id
