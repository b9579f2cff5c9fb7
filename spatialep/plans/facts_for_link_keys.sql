WITH links AS (
  SELECT DISTINCT split_part(file_name, '_', 1) AS cell_line,
         split_part(split_part(name, '_', 1), '.', 1) AS gene_base,
         chrom || ':' || CAST(start AS VARCHAR) || '-' || CAST("end" AS VARCHAR) AS enh_id
  FROM link_calls)
SELECT project_id, ensemble_id, region_id, gene_id, enh_id, avg_dist FROM distance_store d
WHERE EXISTS (SELECT 1 FROM links l WHERE l.gene_base = split_part(d.gene_id, '.', 1) AND l.enh_id = d.enh_id)
