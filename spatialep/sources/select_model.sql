WITH models AS (
  SELECT ensemble_id, list_sort(list(DISTINCT model_id)) AS ms FROM ensemble_beads GROUP BY ensemble_id),
chosen AS (SELECT ensemble_id, ms[3] AS model_id FROM models WHERE len(ms) > 2)
SELECT b.ensemble_id, b.model_id, b.bead_idx, b.x, b.y, b.z
FROM ensemble_beads b JOIN chosen c USING (ensemble_id, model_id)
