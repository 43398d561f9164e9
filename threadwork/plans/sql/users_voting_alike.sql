-- For every voter with at least 5 ballots, the other such voter whose ballots are most alike.
WITH b AS (SELECT DISTINCT user_id, post_id, vote FROM forum_votes WHERE user_id IS NOT NULL AND vote IN (1, -1)),
n AS (SELECT user_id, count(*) AS n FROM b GROUP BY user_id HAVING count(*) >= 5),
s AS (SELECT x.user_id, y.user_id AS other_id, count(*) AS shared
      FROM b x JOIN b y ON x.post_id = y.post_id AND x.vote = y.vote AND x.user_id <> y.user_id
      GROUP BY ALL),
l AS (SELECT s.*, s.shared / (x.n + y.n - s.shared) AS likeness
      FROM s JOIN n x ON x.user_id = s.user_id JOIN n y ON y.user_id = s.other_id)
SELECT user_id, other_id AS alike_user_id, shared AS shared_ballots, likeness
FROM l QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY likeness DESC, other_id) = 1
