-- User ids sharing a name once spaces are stripped and case is folded.
WITH u AS (SELECT DISTINCT id, username, lower(trim(username, ' ')) AS folded_name
           FROM forum_users WHERE username IS NOT NULL)
SELECT folded_name, id AS user_id, username FROM u
WHERE folded_name IN (SELECT folded_name FROM u GROUP BY folded_name HAVING count(*) > 1)
