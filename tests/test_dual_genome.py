"""The dual-genome comparison against an independent DuckDB computation of its pairs and means."""

import duckdb

from spatialep import jobs
from spatialep.tables import TABLES
from tests.compare import diff_rows
from tests.test_stat_jobs import mann_whitney

ATTR = """CASE WHEN regexp_matches(gene_info, '(^|[;\\s])gene_id\\s+"([^"]*)"')
               THEN regexp_extract(gene_info, '(^|[;\\s])gene_id\\s+"([^"]*)"', 2) END"""

SQL = """
WITH latest AS (
  SELECT project.id AS pid, max({'s': submitted_at, 'r': request_id}).r AS rid FROM project_requests GROUP BY 1),
flat AS (
  SELECT r.project.id AS project_id, p AS pos, r.datasets[p] AS ds
  FROM (SELECT *, generate_subscripts(datasets, 1) AS p FROM project_requests) r JOIN latest l ON r.request_id = l.rid),
ref AS (SELECT project_id, ds.ensemble_id AS ref_id, ds.ensemble_region.chromosome AS ref_chr,
               split_part(ds.ensemble_id, '_', 1) || '_' || split_part(ds.ensemble_id, '_', 2) || '_'
               || split_part(ds.ensemble_id, '_', 3) || '_mod_' || array_to_string(string_split(ds.ensemble_id, '_')[4:], '_')
               AS mod_id
        FROM flat WHERE split_part(ds.ensemble_id, '_', 4) <> 'mod'),
modd AS (SELECT project_id, ds.ensemble_id AS mod_id, ds.ensemble_region.chromosome AS mod_chr,
                ds.enhancer_atlas_dataset_name AS enh_ds, ds.gencode_annotation_dataset_name AS gene_ds
         FROM flat QUALIFY row_number() OVER (PARTITION BY project_id, ds.ensemble_id ORDER BY pos) = 1),
c AS (SELECT r.project_id, r.ref_id, r.mod_id, r.ref_chr, m.mod_chr, m.enh_ds, m.gene_ds,
             hr.first_bin AS rf, hr.last_bin AS rl, hr.resolution AS rr,
             hm.first_bin AS mf, hm.last_bin AS ml, hm.resolution AS mr
      FROM ref r JOIN modd m USING (project_id, mod_id)
      JOIN ensemble_heads hr ON hr.ensemble_id = r.ref_id JOIN ensemble_heads hm ON hm.ensemble_id = r.mod_id),
g0 AS (SELECT dataset, """ + ATTR + """ AS gene_id, gene_strand, gene_chr_ref, gene_start_ref, gene_end_ref,
              gene_chr_mod, gene_start_mod, gene_end_mod
       FROM gene_annotation WHERE gene_affected_by_svs IS NULL AND gene_strand IN ('+', '-')
         AND gene_chr_ref IS NOT NULL AND gene_start_ref IS NOT NULL AND gene_end_ref IS NOT NULL
         AND gene_chr_mod IS NOT NULL AND gene_start_mod IS NOT NULL AND gene_end_mod IS NOT NULL),
g1 AS (SELECT * FROM g0 WHERE gene_id IS NOT NULL QUALIFY row_number() OVER (
         PARTITION BY dataset, gene_id ORDER BY gene_strand, gene_chr_ref, gene_start_ref, gene_end_ref, gene_chr_mod,
         gene_start_mod, gene_end_mod) = 1),
e0 AS (SELECT dataset, chr || ':' || CAST(start AS VARCHAR) || '-' || CAST("end" AS VARCHAR) AS enh_id,
              chr || '_' || CAST(start AS VARCHAR) || '_' || CAST("end" AS VARCHAR) AS enh_loci,
              chr, start, "end", chr_mod, start_mod, end_mod
       FROM enhancer_atlas WHERE affected_by IS NULL AND chr IS NOT NULL AND start IS NOT NULL AND "end" IS NOT NULL
         AND score IS NOT NULL AND chr_mod IS NOT NULL AND start_mod IS NOT NULL AND end_mod IS NOT NULL),
e1 AS (SELECT * FROM e0 QUALIFY row_number() OVER (
         PARTITION BY dataset, enh_id ORDER BY enh_loci, chr, start, "end", chr_mod, start_mod, end_mod) = 1),
g AS (SELECT c.project_id, c.ref_id, c.mod_id, g1.gene_id,
             CASE WHEN gene_strand = '+' THEN gene_start_ref ELSE gene_end_ref END AS tss,
             CAST(floor((CASE WHEN gene_strand = '+' THEN gene_start_ref ELSE gene_end_ref END - rf) / rr) AS INTEGER) + 1 AS br,
             CAST(floor((CASE WHEN gene_strand = '+' THEN gene_start_mod ELSE gene_end_mod END - mf) / mr) AS INTEGER) + 1 AS bm
      FROM c JOIN g1 ON g1.dataset = c.gene_ds AND g1.gene_chr_ref = c.ref_chr AND g1.gene_start_ref >= rf
        AND g1.gene_end_ref <= rl AND g1.gene_chr_mod = c.mod_chr AND g1.gene_start_mod >= mf AND g1.gene_end_mod <= ml),
e AS (SELECT c.project_id, c.ref_id, c.mod_id, e1.enh_id, e1.enh_loci, floor((start + "end") / 2) AS centre,
             CAST(floor((floor((start + "end") / 2) - rf) / rr) AS INTEGER) + 1 AS br,
             CAST(floor((floor((start_mod + end_mod) / 2) - mf) / mr) AS INTEGER) + 1 AS bm
      FROM c JOIN e1 ON e1.dataset = c.enh_ds AND e1.chr = c.ref_chr AND e1.start >= rf AND e1."end" <= rl
        AND e1.chr_mod = c.mod_chr AND e1.start_mod >= mf AND e1.end_mod <= ml),
p AS (SELECT g.project_id, g.ref_id, g.mod_id, g.gene_id, e.enh_id, e.enh_loci, g.br AS gbr, g.bm AS gbm,
             e.br AS ebr, e.bm AS ebm
      FROM g JOIN e USING (project_id, ref_id, mod_id)
      WHERE g.br <> e.br AND g.bm <> e.bm AND abs(g.tss - e.centre) <= 1000000),
d AS (
  SELECT p.project_id, p.ref_id, p.gene_id, p.enh_id, p.enh_loci, v.variant, gb.model_id,
         sqrt(power(CAST(gb.x AS DOUBLE) - CAST(eb.x AS DOUBLE), 2) + power(CAST(gb.y AS DOUBLE) - CAST(eb.y AS DOUBLE), 2)
              + power(CAST(gb.z AS DOUBLE) - CAST(eb.z AS DOUBLE), 2)) AS dist
  FROM p CROSS JOIN (VALUES ('ref'), ('mod')) v(variant)
  JOIN ensemble_beads gb ON gb.ensemble_id = CASE WHEN v.variant = 'ref' THEN p.ref_id ELSE p.mod_id END
    AND gb.bead_idx = CASE WHEN v.variant = 'ref' THEN p.gbr ELSE p.gbm END - 1
  JOIN ensemble_beads eb ON eb.ensemble_id = gb.ensemble_id AND eb.model_id = gb.model_id
    AND eb.bead_idx = CASE WHEN v.variant = 'ref' THEN p.ebr ELSE p.ebm END - 1)
SELECT project_id, ref_id AS ensemble_id, gene_id, enh_id, enh_loci,
       avg(dist) FILTER (WHERE variant = 'ref') AS avg_ref, avg(dist) FILTER (WHERE variant = 'mod') AS avg_mod,
       list(dist ORDER BY model_id) FILTER (WHERE variant = 'ref') AS dist_ref,
       list(dist ORDER BY model_id) FILTER (WHERE variant = 'mod') AS dist_mod
FROM d GROUP BY ALL
"""


def test_dual_genome_pairs_match_independent_computation(spark, sf001):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    expected = con.execute(SQL).fetchall()
    got = jobs.dual_genome_pairs(spark, sf001).collect()
    assert len(got) == len(expected) > 0
    want = []
    for project, ens, gene, enh, loci, avg_ref, avg_mod, dref, dmod in expected:
        u, p = mann_whitney(dref, dmod)
        want.append((project, ens, gene, enh, loci, avg_ref, avg_mod, abs(avg_ref - avg_mod), u, p))
    assert not diff_rows(got, want)
