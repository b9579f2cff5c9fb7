WITH facts AS (
  SELECT *, project_cell_lines[1] AS cell_line, split_part(ensemble_id, '_', 3) AS species,
         CASE WHEN split_part(ensemble_id, '_', 4) = 'mod' THEN 'mod' ELSE 'ref' END AS variant
  FROM distance_store),
n AS (SELECT DISTINCT cell_line, gene_id, enh_id, region_id FROM facts WHERE variant = 'ref' AND species = 'Nean'),
d AS (SELECT DISTINCT cell_line, gene_id, enh_id, region_id FROM facts WHERE variant = 'ref' AND species = 'Deni'),
p AS (
  SELECT n.cell_line, n.gene_id, n.enh_id, n.region_id AS region_nean, d.region_id AS region_deni
  FROM n JOIN d USING (cell_line, gene_id, enh_id) WHERE n.region_id <> d.region_id)
SELECT *, count(*) OVER (PARTITION BY cell_line) AS n_cell_line FROM p
