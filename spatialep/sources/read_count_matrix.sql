WITH counts AS (
  SELECT DISTINCT gene_id, sample, n_reads FROM rna_counts),
bad AS (SELECT gene_id FROM counts GROUP BY gene_id HAVING bool_or(n_reads IS NULL) OR bool_or(n_reads < 0)),
kept AS (SELECT gene_id, sample, regexp_extract(sample, '^(.*)_[^_]*$', 1) AS cell_line, n_reads
         FROM counts WHERE gene_id NOT IN (SELECT gene_id FROM bad))
SELECT * FROM kept
