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
enh_req AS (SELECT DISTINCT enhancer_dataset AS dataset, enhancer_type AS dataset_type FROM flat_ds),
gene_req AS (SELECT DISTINCT gene_dataset AS dataset, gene_type AS dataset_type FROM flat_ds),
rows AS (
  SELECT a.dataset, r.dataset_type,
         a.chr || ':' || CAST(a.start AS VARCHAR) || '-' || CAST(a."end" AS VARCHAR) AS enh_id,
         CASE WHEN r.dataset_type = 'tsv_liftovered_mod' THEN a.chr_mod ELSE a.chr END AS enh_chr,
         CASE WHEN r.dataset_type = 'tsv_liftovered_mod' THEN a.start_mod ELSE a.start END AS enh_start,
         CASE WHEN r.dataset_type = 'tsv_liftovered_mod' THEN a.end_mod ELSE a."end" END AS enh_end,
         a.score AS enh_score
  FROM enhancer_atlas a JOIN enh_req r USING (dataset)
  WHERE r.dataset_type IN ('bed', 'tsv_liftovered_ref', 'tsv_liftovered_mod')),
ok AS (SELECT * FROM rows WHERE enh_id IS NOT NULL AND enh_chr IS NOT NULL AND enh_start IS NOT NULL
       AND enh_end IS NOT NULL AND enh_score IS NOT NULL)
SELECT dataset, enh_id, arg_max(enh_chr, (enh_score, enh_chr)) AS enh_chr, enh_start, enh_end,
       max(enh_score) AS enh_score, dataset_type
FROM ok GROUP BY dataset, dataset_type, enh_id, enh_start, enh_end
