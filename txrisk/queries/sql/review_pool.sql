WITH banded AS (
    SELECT *, count(*) FILTER (risk_band = 'High') OVER () = 0 AS is_fallback
    FROM ($risk_bands) WHERE risk_score IS NOT NULL
)
SELECT row_number() OVER (ORDER BY risk_score DESC, row_id)::INT AS pool_rank,
       row_id, risk_score, is_fallback
FROM banded
WHERE is_fallback OR risk_band = 'High'
QUALIFY pool_rank <= 100
