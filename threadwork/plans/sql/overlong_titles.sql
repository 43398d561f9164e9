-- Legacy posts whose title has more than 100 characters.
SELECT id, CAST(length(title) AS INTEGER) AS title_length FROM bad_posts WHERE length(title) > 100
