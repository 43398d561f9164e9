-- Names that only ever vote, with their number of ballots.
WITH {legacy_ctes}
SELECT token AS username, count(*) AS ballots FROM tokens
WHERE token NOT IN (SELECT trim(username, ' ') FROM bad_posts WHERE username IS NOT NULL)
  AND token NOT IN (SELECT trim(username, ' ') FROM bad_comments WHERE username IS NOT NULL)
GROUP BY token
