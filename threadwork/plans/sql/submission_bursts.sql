-- Runs of submissions to one topic in which each follows the one before in under 24 hours.
WITH s AS (SELECT DISTINCT submission_id, submitted_at, trim(topic, ' ') AS topic FROM post_submissions
           WHERE trim(topic, ' ') <> ''),
p AS (SELECT *, CASE WHEN submitted_at - lag(submitted_at) OVER w >= INTERVAL 24 HOURS THEN 1 ELSE 0 END AS starts
      FROM s WINDOW w AS (PARTITION BY topic ORDER BY submitted_at, submission_id)),
b AS (SELECT *, sum(starts) OVER (PARTITION BY topic ORDER BY submitted_at, submission_id) AS burst FROM p)
SELECT topic, min(submitted_at) AS started_at, max(submitted_at) AS ended_at, count(*) AS submissions
FROM b GROUP BY topic, burst
