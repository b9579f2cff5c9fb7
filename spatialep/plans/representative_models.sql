WITH per_model AS (
  SELECT ensemble_id, model_id, count(DISTINCT bead_idx) AS n FROM ensemble_beads GROUP BY ALL),
per_ens AS (SELECT ensemble_id, min(n) AS lo, max(n) AS hi FROM per_model GROUP BY ensemble_id),
good AS (
  SELECT p.ensemble_id, h.first_bin, h.resolution FROM per_ens p JOIN ensemble_heads h USING (ensemble_id)
  WHERE p.lo = p.hi AND p.lo = (h.last_bin - h.first_bin) / h.resolution + 1),
apart AS (
  SELECT a.ensemble_id, a.model_id, a.bead_idx AS bead_a, b.bead_idx AS bead_b,
         sqrt(pow(CAST(a.x AS DOUBLE) - b.x, 2) + pow(CAST(a.y AS DOUBLE) - b.y, 2) + pow(CAST(a.z AS DOUBLE) - b.z, 2)) AS d
  FROM ensemble_beads a JOIN good USING (ensemble_id)
  JOIN ensemble_beads b ON a.ensemble_id = b.ensemble_id AND a.model_id = b.model_id AND a.bead_idx < b.bead_idx),
differences AS (
  SELECT m.ensemble_id, m.model_id, sqrt(avg(pow(m.d - n.d, 2))) AS difference
  FROM apart m JOIN apart n ON m.ensemble_id = n.ensemble_id AND m.bead_a = n.bead_a AND m.bead_b = n.bead_b
    AND m.model_id != n.model_id
  GROUP BY m.ensemble_id, m.model_id, n.model_id),
means AS (SELECT ensemble_id, model_id, avg(difference) AS mean_difference FROM differences GROUP BY ensemble_id, model_id)
SELECT ensemble_id, model_id, mean_difference, CAST(row_number() OVER (
         PARTITION BY ensemble_id ORDER BY mean_difference NULLS LAST, model_id) AS INTEGER) AS rank
FROM (SELECT DISTINCT ensemble_id, model_id FROM ensemble_beads JOIN good USING (ensemble_id))
LEFT JOIN means USING (ensemble_id, model_id)
