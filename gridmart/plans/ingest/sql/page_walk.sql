-- uses: parsed_pages
-- Every offset that a client visits, with the outcome on the one where it stops.
WITH RECURSIVE newest AS (
    SELECT page_id, request_id, page_offset, http_status, document IS NOT NULL AS is_object, records,
           coalesce(${number: total}, 0) AS announced
    FROM parsed_pages
    QUALIFY row_number() OVER (PARTITION BY request_id, page_offset ORDER BY page_id DESC) = 1
),
walk AS (
    SELECT DISTINCT request_id, route, page_length, -page_length::BIGINT AS page_offset, NULL::BIGINT AS page_id,
           NULL::VARCHAR AS outcome, 0::BIGINT AS pages_read, 0::BIGINT AS records_read
    FROM api_pages
    UNION ALL
    SELECT w.request_id, w.route, w.page_length, w.page_offset + w.page_length, p.page_id,
           CASE WHEN p.page_id IS NULL THEN 'missing_page'
                WHEN p.http_status IS DISTINCT FROM 200 THEN 'http_error'
                WHEN NOT p.is_object THEN 'bad_body'
                WHEN p.records = 0 THEN 'empty_page'
                WHEN w.records_read + p.records >= p.announced THEN 'complete' END,
           w.pages_read + CASE WHEN p.http_status = 200 AND p.records > 0 THEN 1 ELSE 0 END,
           w.records_read + CASE WHEN p.http_status = 200 THEN p.records ELSE 0 END
    FROM walk w
    LEFT JOIN newest p ON p.request_id = w.request_id AND p.page_offset = w.page_offset + w.page_length
    WHERE w.outcome IS NULL
)
SELECT * FROM walk WHERE page_offset >= 0
