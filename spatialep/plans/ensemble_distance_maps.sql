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
pairs AS (
  SELECT ensemble_id, bead_a, bead_b, avg(d) AS mean_dist, var_pop(d) AS var_dist
  FROM apart GROUP BY ensemble_id, bead_a, bead_b),
usual AS (
  SELECT *, avg(mean_dist) OVER (PARTITION BY ensemble_id, bead_b - bead_a) AS expected_dist FROM pairs)
SELECT ensemble_id, bead_a, bead_b, first_bin + bead_a * resolution AS start_a, first_bin + bead_b * resolution AS start_b,
       mean_dist, var_dist, expected_dist, mean_dist / nullif(expected_dist, 0) AS ratio
FROM usual JOIN good USING (ensemble_id)
