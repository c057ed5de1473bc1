SELECT column_name, level_text, count(*) AS total, count(*) FILTER (true_label = 1) AS positives,
       100 * positives / total AS positive_rate_percent,
       row_number() OVER (PARTITION BY column_name ORDER BY positives DESC, level_text)::INT
           AS level_rank
FROM scored_transactions UNPIVOT (level_text FOR column_name IN (type, category))
WHERE risk_score BETWEEN 0 AND 1 AND NOT isnan(risk_score)
GROUP BY column_name, level_text
QUALIFY column_name = 'type' OR level_rank <= 12
