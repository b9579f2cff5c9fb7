WITH packed AS (
  SELECT ensemble_id, CAST(count(DISTINCT model_id) AS INTEGER) AS n_packed FROM ensemble_beads GROUP BY 1),
models AS (SELECT DISTINCT ensemble_id, model_id FROM ensemble_beads),
f AS (SELECT d.*, p.n_packed FROM distance_store d JOIN packed p USING (ensemble_id)),
per_model AS (
  SELECT f.project_id, f.ensemble_id, f.region_id, f.gene_id, f.enh_id, m.model_id,
         sqrt(power(CAST(gb.x AS DOUBLE) - CAST(eb.x AS DOUBLE), 2) + power(CAST(gb.y AS DOUBLE) - CAST(eb.y AS DOUBLE), 2)
              + power(CAST(gb.z AS DOUBLE) - CAST(eb.z AS DOUBLE), 2)) AS r
  FROM f JOIN models m ON m.ensemble_id = f.ensemble_id
  LEFT JOIN ensemble_beads gb ON gb.ensemble_id = f.ensemble_id AND gb.model_id = m.model_id
    AND gb.bead_idx = f.gene_model_position
  LEFT JOIN ensemble_beads eb ON eb.ensemble_id = f.ensemble_id AND eb.model_id = m.model_id
    AND eb.bead_idx = f.enh_model_position),
rec AS (
  SELECT project_id, ensemble_id, region_id, gene_id, enh_id, list(r ORDER BY model_id) AS rec,
         bool_and(r IS NOT NULL) AS complete, avg(r) AS ravg
  FROM per_model GROUP BY ALL)
SELECT f.project_id, f.ensemble_id, f.region_id, f.gene_id, f.enh_id, f.avg_dist AS stored_avg,
       CASE WHEN rec.complete THEN rec.ravg END AS recomputed_avg, f.n_packed,
       coalesce(rec.complete AND f.number_bins = f.n_packed AND len(f.dist) = len(rec.rec)
                AND list_bool_and(list_transform(range(1, len(rec.rec) + 1),
                    lambda i: coalesce(abs(f.dist[i] - rec.rec[i]) <= 1e-5 * greatest(1.0, rec.rec[i]), false))),
                false) AS matches
FROM f JOIN rec USING (project_id, ensemble_id, region_id, gene_id, enh_id)
