-- Stored row counts of the five forum tables.
SELECT (SELECT count(*) FROM forum_users) AS users, (SELECT count(*) FROM forum_topics) AS topics,
       (SELECT count(*) FROM forum_posts) AS posts, (SELECT count(*) FROM forum_comments) AS comments,
       (SELECT count(*) FROM forum_votes) AS votes
