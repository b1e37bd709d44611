SELECT record_id, indicator, country, extracted_at,
       ${number: i.value} AS value,
       trim(period_raw, ' ') AS label,
       CASE WHEN regexp_full_match(label, '\d{4}(M0?[1-9]|M1[0-2]|-0[1-9]|-1[0-2])') THEN 'month'
            WHEN regexp_full_match(label, '\d{4}(\.0)?') THEN 'year' END AS form,
       label[:4] || CASE form WHEN 'month' THEN '-' || lpad(label[6:], 2, '0') WHEN 'year' THEN '-01' END AS period,
       (period || '-01')::DATE AS day
FROM indicator_records i
