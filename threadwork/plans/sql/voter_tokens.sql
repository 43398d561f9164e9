-- voter_tokens over the legacy export.
WITH {legacy_ctes}
SELECT post_id, list, position, token FROM tokens
