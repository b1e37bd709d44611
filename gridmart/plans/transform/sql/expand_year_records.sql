-- uses: typed_indicators
SELECT DISTINCT record_id, indicator, country, printf('%s-%02d', label, unnest(range(1, 13))) AS period, value
FROM typed_indicators
WHERE form = 'year' AND len(label) = 4
