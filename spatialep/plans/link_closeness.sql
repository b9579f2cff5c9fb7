WITH facts AS (
  SELECT *, project_cell_lines[1] AS cell_line, split_part(ensemble_id, '_', 3) AS species,
         CASE WHEN split_part(ensemble_id, '_', 4) = 'mod' THEN 'mod' ELSE 'ref' END AS variant
  FROM distance_store),
links AS (
  SELECT DISTINCT split_part(file_name, '_', 1) AS cell_line,
         split_part(split_part(name, '_', 1), '.', 1) AS gene_base,
         chrom || ':' || CAST(start AS VARCHAR) || '-' || CAST("end" AS VARCHAR) AS enh_id
  FROM link_calls),
flagged AS (
  SELECT project_id, ensemble_id, region_id, gene_id, enh_id, cell_line, avg_dist,
         abs(gene_model_position - enh_model_position) AS separation,
         EXISTS (SELECT 1 FROM links l WHERE l.cell_line = f.cell_line
                 AND l.gene_base = split_part(f.gene_id, '.', 1) AND l.enh_id = f.enh_id) AS has_link
  FROM facts f WHERE gene_type = 'protein_coding' AND enh_tSS_distance < 1000000),
compared AS (
  SELECT *, (SELECT count(*) FROM flagged c WHERE NOT c.has_link AND c.project_id = f.project_id
             AND c.ensemble_id = f.ensemble_id AND c.region_id = f.region_id AND c.separation = f.separation) AS n_controls,
         (SELECT avg(avg_dist) FROM flagged c WHERE NOT c.has_link AND c.project_id = f.project_id
          AND c.ensemble_id = f.ensemble_id AND c.region_id = f.region_id AND c.separation = f.separation) AS expected_dist
  FROM flagged f WHERE has_link)
SELECT project_id, ensemble_id, region_id, gene_id, enh_id, cell_line, separation, avg_dist, n_controls, expected_dist,
       avg_dist / nullif(expected_dist, 0) AS ratio
FROM compared
