WITH counts AS (
  SELECT DISTINCT gene_id, sample, n_reads FROM rna_counts),
bad AS (SELECT gene_id FROM counts GROUP BY gene_id HAVING bool_or(n_reads IS NULL) OR bool_or(n_reads < 0)),
kept AS (SELECT gene_id, sample, regexp_extract(sample, '^(.*)_[^_]*$', 1) AS cell_line, n_reads
         FROM counts WHERE gene_id NOT IN (SELECT gene_id FROM bad)),
c AS (SELECT * FROM kept WHERE cell_line IN ('HX11', 'WT05')),
ns AS (SELECT count(DISTINCT sample) AS n FROM c),
g AS (SELECT gene_id, avg(ln(n_reads)) AS lg FROM c GROUP BY gene_id
      HAVING count(*) FILTER (WHERE n_reads > 0) = (SELECT n FROM ns))
SELECT c.sample, c.cell_line, quantile_cont(c.n_reads / exp(g.lg), 0.5) AS size_factor
FROM c JOIN g USING (gene_id) GROUP BY c.sample, c.cell_line
