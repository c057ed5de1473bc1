WITH scored AS (SELECT 0 AS grp, true_label, risk_score AS score FROM scored_transactions),
thresholds AS (SELECT 0 AS grp, unnest([0.5, 0.99])::DOUBLE AS threshold)
SELECT if(threshold = 0.5, 'Default 0.50', 'Optimised 0.99') AS threshold_source, * EXCLUDE (grp)
FROM ($measures)
