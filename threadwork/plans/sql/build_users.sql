-- build_users over the legacy export.
WITH {legacy_ctes}
SELECT id, username, last_logged_in_at FROM users
