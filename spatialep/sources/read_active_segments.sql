WITH active AS (
  SELECT DISTINCT cell_line, chrom, start, "end", name FROM chromatin_segments
  WHERE name IN ('TssA', 'TssAFlnk', 'TxFlnk', 'Tx', 'TxWk', 'EnhG', 'EnhG1', 'EnhG2', 'Enh', 'EnhA1', 'EnhA2'))
SELECT * FROM active
