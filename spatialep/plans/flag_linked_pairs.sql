WITH facts AS (
  SELECT *, project_cell_lines[1] AS cell_line, split_part(ensemble_id, '_', 3) AS species,
         CASE WHEN split_part(ensemble_id, '_', 4) = 'mod' THEN 'mod' ELSE 'ref' END AS variant
  FROM distance_store),
links AS (
  SELECT DISTINCT split_part(file_name, '_', 1) AS cell_line,
         split_part(split_part(name, '_', 1), '.', 1) AS gene_base,
         chrom || ':' || CAST(start AS VARCHAR) || '-' || CAST("end" AS VARCHAR) AS enh_id
  FROM link_calls)
SELECT project_id, ensemble_id, cell_line, region_id, split_part(gene_id, '.', 1) AS gene_id, enh_id,
       avg_dist AS dist_avg_dist,
       EXISTS (SELECT 1 FROM links l WHERE l.cell_line = f.cell_line
               AND l.gene_base = split_part(f.gene_id, '.', 1) AND l.enh_id = f.enh_id) AS has_link
FROM facts f
