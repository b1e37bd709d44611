-- uses: page_walk
SELECT w.request_id, w.route,
       w.page_offset + unnest(range(p.records)) AS position,
       unnest(json_extract(p.document, '$.response.data[*]')) AS record
FROM page_walk w
JOIN parsed_pages p USING (page_id)
WHERE w.request_id IN (SELECT request_id FROM page_walk WHERE outcome IN ('complete', 'empty_page'))
