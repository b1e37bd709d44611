-- uses: typed_generation
SELECT fuel_type_id, units / 1e12 AS total_generation, 100 * units / nullif(sum(units) OVER (), 0) AS share_pct,
       if(min(units) OVER () <= 0, 'infinity'::DOUBLE, units / min(units) OVER ()) AS ratio_to_min
FROM (
    SELECT fueltypeid AS fuel_type_id, coalesce(sum(${units: net_generation_mwh}), 0) AS units
    FROM typed_generation
    WHERE fueltypeid IS NOT NULL
    GROUP BY ALL
)
