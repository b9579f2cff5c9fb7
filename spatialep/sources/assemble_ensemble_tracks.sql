WITH per_model AS (
  SELECT ensemble_id, model_id, count(DISTINCT bead_idx) AS n FROM ensemble_beads GROUP BY ALL),
per_ens AS (SELECT ensemble_id, min(n) AS lo, max(n) AS hi FROM per_model GROUP BY ensemble_id),
good AS (
  SELECT p.ensemble_id FROM per_ens p JOIN ensemble_heads h USING (ensemble_id)
  WHERE p.lo = p.hi AND p.lo = (h.last_bin - h.first_bin) / h.resolution + 1)
SELECT ensemble_id, bead_idx, CAST(count(*) AS INTEGER) AS n_models,
       list({'x': x, 'y': y, 'z': z} ORDER BY model_id) AS track
FROM ensemble_beads JOIN good USING (ensemble_id) GROUP BY ensemble_id, bead_idx
