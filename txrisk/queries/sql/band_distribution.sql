SELECT risk_band, count(row_id) AS row_count,
       100 * count(row_id) / nullif(sum(count(row_id)) OVER (), 0) AS percent_of_rows
FROM (SELECT unnest(['Low', 'Medium', 'High']) AS risk_band)
LEFT JOIN ($risk_bands) USING (risk_band)
GROUP BY risk_band
