-- Users never logged in, or last logged in strictly before one calendar year before 2027-01-01 UTC.
SELECT DISTINCT id, username, last_logged_in_at
FROM forum_users
WHERE last_logged_in_at IS NULL
   OR last_logged_in_at < TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 1 YEAR
