-- Exact username match for the default name.
SELECT DISTINCT id, username, last_logged_in_at FROM forum_users WHERE username = 'Thread.Warden'
