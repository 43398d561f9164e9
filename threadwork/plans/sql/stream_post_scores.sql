-- Per voted post id: score and number of vote rows.
SELECT post_id, CAST(coalesce(sum(vote), 0) AS BIGINT) AS score, count(*) AS votes FROM forum_votes GROUP BY post_id
