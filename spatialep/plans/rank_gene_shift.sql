WITH facts AS (
  SELECT *, project_cell_lines[1] AS cell_line, split_part(ensemble_id, '_', 3) AS species,
         CASE WHEN split_part(ensemble_id, '_', 4) = 'mod' THEN 'mod' ELSE 'ref' END AS variant
  FROM distance_store),
m AS (
  SELECT gene_id, avg(CASE WHEN cell_line = 'HX11' THEN avg_dist END) AS mean_a,
         avg(CASE WHEN cell_line = 'KM27' THEN avg_dist END) AS mean_b
  FROM facts
  WHERE species = 'Nean' AND variant = 'ref' AND gene_type = 'protein_coding' AND cell_line IN ('HX11', 'KM27')
  GROUP BY gene_id)
SELECT CAST(row_number() OVER (ORDER BY abs(mean_a - mean_b) DESC, gene_id) AS INTEGER) AS rank,
       gene_id, mean_a, mean_b, abs(mean_a - mean_b) AS abs_diff
FROM m WHERE mean_a IS NOT NULL AND mean_b IS NOT NULL
ORDER BY rank LIMIT 100
