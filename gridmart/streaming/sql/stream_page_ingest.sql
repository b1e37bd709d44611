-- uses: parsed_pages
SELECT route, fetched_at::DATE AS fetch_date, count(*) FILTER (is_good) AS good_pages,
       count(*) FILTER (NOT is_good) AS bad_pages, sum(if(is_good, records, 0))::BIGINT AS record_count
FROM (SELECT *, coalesce(http_status = 200, false) AND document IS NOT NULL AS is_good FROM parsed_pages)
GROUP BY ALL
