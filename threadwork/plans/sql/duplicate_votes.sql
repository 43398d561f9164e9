-- (post, user) pairs voted more than once.
SELECT post_id, user_id, count(*) AS votes FROM forum_votes
WHERE user_id IS NOT NULL GROUP BY post_id, user_id HAVING count(*) > 1
