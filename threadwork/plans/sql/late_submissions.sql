-- Submissions received more than an hour after they were made, with the delay in whole seconds.
SELECT submission_id, submitted_at, received_at, delay_seconds FROM (
  SELECT DISTINCT submission_id, submitted_at, received_at,
         CAST(floor(epoch(received_at)) AS BIGINT) - CAST(floor(epoch(submitted_at)) AS BIGINT)
           AS delay_seconds
  FROM post_submissions) s
WHERE delay_seconds > 3600
