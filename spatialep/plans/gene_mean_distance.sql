WITH facts AS (
  SELECT *, project_cell_lines[1] AS cell_line, split_part(ensemble_id, '_', 3) AS species,
         CASE WHEN split_part(ensemble_id, '_', 4) = 'mod' THEN 'mod' ELSE 'ref' END AS variant
  FROM distance_store)
SELECT cell_line, species, variant, gene_id, avg(avg_dist) AS mean_dist, count(*) AS n_rows
FROM facts GROUP BY cell_line, species, variant, gene_id
