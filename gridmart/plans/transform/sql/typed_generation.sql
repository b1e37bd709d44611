SELECT * EXCLUDE (period, generation),
       ${month: g.period} AS period,
       (${month: g.period} || '-01')::DATE AS day,
       ${number: sectorid} AS producer,
       ${number: generation} AS net_generation_mwh
FROM generation_records g
