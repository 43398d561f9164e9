-- Votes whose non-NULL value is neither -1 nor 1.
SELECT DISTINCT 'votes' AS table_name, 'vote_domain' AS rule, id AS row_id
FROM forum_votes WHERE vote NOT IN (-1, 1)
