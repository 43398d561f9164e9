-- Submissions resolved, validated and numbered in submission order.
WITH {submission_ctes}
SELECT submission_id,
       CASE WHEN accepted THEN (SELECT max(id) FROM forum_posts)
            + row_number() OVER (PARTITION BY accepted ORDER BY submitted_at, submission_id) END AS post_id,
       CASE WHEN accepted THEN topic_id END AS topic_id,
       CASE WHEN accepted THEN user_id END AS user_id, accepted
FROM r
