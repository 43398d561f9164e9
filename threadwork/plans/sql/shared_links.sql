-- URLs posted two or more times.
SELECT url, count(*) AS posts, count(DISTINCT user_id) AS authors, min(id) AS first_post_id
FROM forum_posts WHERE url IS NOT NULL GROUP BY url HAVING count(*) > 1
