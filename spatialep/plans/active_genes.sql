WITH gtf AS (
  SELECT dataset, line_no, string_split(line, chr(9)) AS f
  FROM gtf_lines WHERE NOT starts_with(line, '#')),
gtf_genes AS (
  SELECT dataset, line_no, CASE WHEN regexp_matches(f[9], '(^|[;\s])gene_id\s+"([^"]*)"')
            THEN regexp_extract(f[9], '(^|[;\s])gene_id\s+"([^"]*)"', 2) END AS gene_id,
         CASE WHEN regexp_matches(f[9], '(^|[;\s])gene_type\s+"([^"]*)"')
            THEN regexp_extract(f[9], '(^|[;\s])gene_type\s+"([^"]*)"', 2) END AS gene_type,
         CASE WHEN regexp_matches(f[9], '(^|[;\s])gene_name\s+"([^"]*)"')
            THEN regexp_extract(f[9], '(^|[;\s])gene_name\s+"([^"]*)"', 2) END AS gene_name,
         f[1] AS gene_chr, CAST(f[4] AS BIGINT) - 1 AS gene_start, CAST(f[5] AS BIGINT) AS gene_end,
         f[7] AS gene_strand
  FROM gtf
  WHERE len(f) = 9 AND regexp_matches(f[4], '^[+-]?[0-9]+$') AND regexp_matches(f[5], '^[+-]?[0-9]+$')
    AND f[3] = 'gene'),
active AS (
  SELECT DISTINCT cell_line, chrom, start, "end", name FROM chromatin_segments
  WHERE name IN ('TssA', 'TssAFlnk', 'TxFlnk', 'Tx', 'TxWk', 'EnhG', 'EnhG1', 'EnhG2', 'Enh', 'EnhA1', 'EnhA2')),
pts AS (SELECT split_part(gene_id, '.', 1) AS gene_id, gene_chr AS chrom, unnest([gene_start, gene_end]) AS pos
        FROM gtf_genes WHERE gene_type = 'protein_coding'),
act AS (SELECT DISTINCT a.cell_line, p.gene_id FROM pts p JOIN active a
        ON a.chrom = p.chrom AND a.start <= p.pos AND p.pos <= a."end")
SELECT * FROM act
