-- The files of a tree that has taken in the whole inbox.
-- uses: inbox_routes
SELECT DISTINCT ON (dest) * FROM inbox_routes WHERE dest IS NOT NULL ORDER BY received_at DESC, path DESC
