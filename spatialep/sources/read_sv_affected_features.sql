SELECT DISTINCT * FROM (
  SELECT dataset, 'gene' AS kind, CASE WHEN regexp_matches(gene_info, '(^|[;\s])gene_id\s+"([^"]*)"')
            THEN regexp_extract(gene_info, '(^|[;\s])gene_id\s+"([^"]*)"', 2) END AS feature_id,
         gene_affected_by_svs AS variant_name, gene_start_ref AS start_ref, gene_end_ref AS end_ref,
         gene_start_mod AS start_mod, gene_end_mod AS end_mod
  FROM gene_annotation WHERE gene_affected_by_svs IS NOT NULL
  UNION ALL
  SELECT dataset, 'enhancer', chr || ':' || CAST(start AS VARCHAR) || '-' || CAST("end" AS VARCHAR),
         affected_by, start, "end", start_mod, end_mod
  FROM enhancer_atlas WHERE affected_by IS NOT NULL)
WHERE start_ref IS NOT NULL AND end_ref IS NOT NULL
