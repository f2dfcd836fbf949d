-- Detail fetches answered with HTTP 200, one row per fetch.
SELECT DISTINCT fetch_id, productid, fetched_at FROM detail_responses WHERE status = 200
