WITH scored AS (SELECT 0 AS grp, true_label, risk_score AS score FROM scored_transactions),
thresholds AS (SELECT 0 AS grp, unnest(range(5, 100, 5)) / 100 AS threshold)
SELECT threshold, true_positives AS caught, false_positives AS false_alarms,
       false_negatives AS missed
FROM ($measures)
