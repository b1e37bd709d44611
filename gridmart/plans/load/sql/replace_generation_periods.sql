-- uses: build_fact_generation
SELECT * EXCLUDE (time_id, year)
FROM (FROM build_fact_generation UNION ALL FROM stored_generation ANTI JOIN build_fact_generation USING (period))
