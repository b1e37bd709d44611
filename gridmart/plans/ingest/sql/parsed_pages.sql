SELECT *,
       coalesce(json_array_length(document, '$.response.data'), 0)::BIGINT AS records,
       document ->> '$.response.total' AS total
FROM (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body::JSON END AS document
    FROM (SELECT DISTINCT * FROM api_pages)
)
