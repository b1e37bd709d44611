SELECT * REPLACE (period[:4]::INTEGER AS year), quarter((period || '-01')::DATE)::INTEGER AS quarter
FROM stored_generation
