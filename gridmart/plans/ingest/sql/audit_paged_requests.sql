-- uses: page_walk
SELECT request_id, route, outcome, page_offset AS stop_offset, pages_read, records_read
FROM page_walk
WHERE outcome IS NOT NULL
