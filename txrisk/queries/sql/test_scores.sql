-- The deployed model's scores of the test rows.
SELECT * FROM ($frozen_scores)
WHERE model_name = 'boosted_v3'
  AND row_id IN (SELECT row_id FROM ($split_rows) WHERE split = 'test')
