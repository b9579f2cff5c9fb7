WITH latest AS (
  SELECT project.id AS pid, max({'s': submitted_at, 'r': request_id}).r AS cur
  FROM project_requests GROUP BY project.id),
flat AS (
  SELECT request_id, project.id AS project_id, CAST(pos - 1 AS INTEGER) AS pos, datasets[pos] AS ds,
         configuration
  FROM (SELECT *, generate_subscripts(datasets, 1) AS pos FROM project_requests)),
flat_ds AS (
  SELECT f.request_id, f.pos, f.project_id, f.ds.ensemble_id AS ensemble_id,
         f.ds.ensemble_region.chromosome AS chromosome, f.ds.ensemble_region.start AS start,
         f.ds.ensemble_region."end" AS "end", f.ds.enhancer_atlas_dataset_name AS enhancer_dataset,
         coalesce(f.ds.enhancer_atlas_dataset_type, 'bed') AS enhancer_type,
         f.ds.gencode_annotation_dataset_name AS gene_dataset,
         coalesce(f.ds.gencode_annotation_dataset_type, 'gtf') AS gene_type,
         f.configuration.base_pair_linear_distance_threshold AS threshold,
         CAST(coalesce(f.configuration.enhancer_promoter_pairs_chunk_size, 10000) AS INTEGER) AS chunk_size,
         f.request_id = l.cur AS is_current
  FROM flat f LEFT JOIN latest l ON l.pid = f.project_id),
grid AS (
  SELECT ensemble_id, first_bin, last_bin,
         CASE WHEN split_part(ensemble_id, '_', 4) = 'mod' THEN split_part(ensemble_id, '_', 5)
              ELSE split_part(ensemble_id, '_', 4) END AS grid_chr
  FROM ensemble_heads)
SELECT f.request_id, f.pos, f.ensemble_id,
       CASE WHEN starts_with(f.chromosome, 'chr') THEN f.chromosome ELSE 'chr' || f.chromosome END
         || ':' || CAST(f.start AS VARCHAR) || '-' || CAST(f."end" AS VARCHAR) AS region_text,
       CASE WHEN f.start IS NULL OR f."end" IS NULL OR f.start < 0 OR f."end" < 0 OR f.start >= f."end"
              THEN 'bad_region'
            WHEN g.ensemble_id IS NULL THEN 'unknown_ensemble'
            WHEN f."end" < g.first_bin OR f.start > g.last_bin THEN 'outside_grid' END AS reason
FROM flat_ds f LEFT JOIN grid g USING (ensemble_id)
