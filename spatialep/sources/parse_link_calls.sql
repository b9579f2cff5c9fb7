WITH parsed AS (
  SELECT split_part(file_name, '_', 1) AS cell_line,
         chrom || ':' || CAST(start AS VARCHAR) || '-' || CAST("end" AS VARCHAR) AS enh_id,
         split_part(name, '_', 1) AS gene_id, NULLIF(split_part(name, '_', 2), '') AS symbol,
         TRY_CAST(NULLIF(split_part(name, '_', 3), '') AS DOUBLE) AS pval,
         TRY_CAST(NULLIF(split_part(name, '_', 4), '') AS DOUBLE) AS qval
  FROM link_calls),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cell_line, enh_id, gene_id
                               ORDER BY coalesce(pval, 'inf'::DOUBLE), coalesce(qval, 'inf'::DOUBLE),
                                        symbol NULLS FIRST) AS rn
  FROM parsed)
SELECT cell_line, enh_id, gene_id, split_part(gene_id, '.', 1) AS gene_base, symbol, pval, qval
FROM ranked WHERE rn = 1
