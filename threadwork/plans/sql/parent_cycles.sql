-- Comments that are their own ancestor, with the loop length.
WITH {thread_ctes}
SELECT id, CAST(min(n) - 1 AS INTEGER) AS cycle_length FROM walk WHERE cur = id AND n > 1 GROUP BY id
