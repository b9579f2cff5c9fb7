"""File readers round-trip the tables: rows written as BED/TSV/GTF read back equal."""

from pyspark.sql import functions as F

from spatialep.sources import files
from spatialep.tables import read_table


def write_tsv(df, path, header):
    df.coalesce(1).write.option("sep", "\t").option("header", header).csv(path)


def test_liftover_and_bed_enhancers_round_trip(spark, sf001, scratch):
    atlas = read_table(spark, sf001, "enhancer_atlas").filter(F.col("dataset") == "enh_HX11_Nean_b000")
    cols = list(files.LIFTOVER_ENHANCER_COLUMNS)
    write_tsv(atlas.select(*cols), f"{scratch}/lift", True)
    back = files.read_enhancer_liftover(spark, f"{scratch}/lift").drop("dataset")
    assert back.exceptAll(atlas.select(*cols)).count() == 0 and atlas.select(*cols).exceptAll(back).count() == 0
    bed = atlas.select("chr", "start", "end", "score").dropna()
    write_tsv(bed, f"{scratch}/bed", False)
    got = files.read_enhancer_bed(spark, f"{scratch}/bed").select("chr", "start", "end", "score")
    assert got.exceptAll(bed).count() == 0 and bed.exceptAll(got).count() == 0


def test_gene_liftover_round_trip(spark, sf001, scratch):
    genes = read_table(spark, sf001, "gene_annotation").filter(F.col("dataset") == "genes_Nean_b000")
    cols = list(files.LIFTOVER_GENE_COLUMNS)
    write_tsv(genes.select(*cols), f"{scratch}/genes", True)
    back = files.read_gene_liftover(spark, f"{scratch}/genes").drop("dataset")
    assert back.exceptAll(genes.select(*cols)).count() == 0


def test_gtf_text_round_trip(spark, sf001, scratch):
    lines = read_table(spark, sf001, "gtf_lines").orderBy("line_no").collect()
    path = f"{scratch}/gencode_like_b000.gtf"
    with open(path, "w") as fh:
        fh.write("\n".join(r["line"] for r in lines) + "\n")
    back = files.read_gtf_text(spark, path).orderBy("line_no").collect()
    assert [(r["line_no"], r["line"]) for r in back] == [(r["line_no"], r["line"]) for r in lines]
    assert {r["dataset"] for r in back} == {"gencode_like_b000"}


def test_link_bed_and_counts(spark, sf001, scratch):
    links = read_table(spark, sf001, "link_calls").filter(F.col("file_name") == "HX11_links_b000.bed")
    path = f"{scratch}/HX11_links_b000.bed"
    with open(path, "w") as fh:
        for r in links.collect():
            fh.write(f"{r['chrom']}\t{r['start']}\t{r['end']}\t{r['name']}\n")
    back = files.read_link_bed(spark, path)
    assert back.exceptAll(links).count() == 0 and links.exceptAll(back).count() == 0
    # made-up count matrix with a banner line
    with open(f"{scratch}/counts.tsv", "w") as fh:
        fh.write("# banner\ngene\tA_rep1\tA_rep2\nG1.1\t5\t0\nG2.1\t7\t12.0\n")
    counts = {(r.gene_id, r.sample): r.n_reads for r in files.read_count_table(spark, f"{scratch}/counts.tsv").collect()}
    assert counts == {("G1.1", "A_rep1"): 5, ("G1.1", "A_rep2"): 0, ("G2.1", "A_rep1"): 7, ("G2.1", "A_rep2"): 12}


def test_gtf_line_numbers_survive_many_splits(spark, scratch):
    # a made-up annotation file read in small splits
    path = f"{scratch}/big_b001.gtf"
    with open(path, "w") as fh:
        for i in range(1, 3001):
            fh.write(f'chr1\tsrc\tgene\t{i}\t{i + 10}\t.\t+\t.\tgene_id "G{i}.1";\n')
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        rows = files.read_gtf_text(spark, path).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r.line_no, r.line.split("\t")[3]) for r in rows) == [(i, str(i)) for i in range(1, 3001)]


def test_request_files_read_like_the_table(spark, sf001, scratch):
    import json

    reqs = read_table(spark, sf001, "project_requests").orderBy("request_id").collect()
    for r in reqs:
        doc = {"project": r.project.asDict(recursive=True), "datasets": [d.asDict(recursive=True) for d in r.datasets],
               "configuration": r.configuration.asDict()}
        with open(f"{scratch}/req_{r.request_id}.json", "w") as fh:
            json.dump(doc, fh, indent=2)
    back = files.read_request_files(spark, scratch).collect()
    assert sorted((b.project.id, len(b.datasets)) for b in back) == sorted((r.project.id, len(r.datasets)) for r in reqs)
    assert all(b.submitted_at is not None and b.request_id >= 0 for b in back)


def test_segment_bed_reads_states_and_colours(spark, sf001, scratch):
    segs = read_table(spark, sf001, "chromatin_segments").filter(F.col("cell_line") == "HX11")
    path = f"{scratch}/HX11_states.bed"
    with open(path, "w") as fh:
        for r in segs.collect():
            fh.write(f"{r['chrom']}\t{r['start']}\t{r['end']}\t{r['name']}\t0\t.\t{r['start']}\t{r['end']}\t{r['item_rgb']}\n")
    back = files.read_segment_bed(spark, path, "HX11")
    assert back.exceptAll(segs).count() == 0 and segs.exceptAll(back).count() == 0


def test_packed_arrays_are_imported_and_bad_ones_reported(spark, scratch):
    import json

    import numpy as np

    from spatialep.sources.packed_files import check_packed, read_packed_files, unpack_arrays

    # made-up ensembles: a good one with a missing bead, and one for each fault
    good = np.arange(12, dtype="f4").reshape(2, 2, 3)
    good[1, 0] = np.nan
    arrays = {"good": good, "flat": np.zeros(4, "f4"), "short": good[:1], "wide": np.zeros((2, 3, 3), "f4"), "alone": good}
    for name in ("good", "flat", "short", "wide", "cut", "absent"):
        head = {"name": name, "first_bin": 0, "last_bin": 1000, "resolution": 1000, "count": 2}
        with open(f"{scratch}/{name}.metadata.json", "w") as fh:
            json.dump(head, fh)
    for name, array in arrays.items():
        np.save(f"{scratch}/{name}.coordinates.npy", array)
    with open(f"{scratch}/cut.coordinates.npy", "wb") as fh:
        fh.write(b"not an array")
    heads, files_found = read_packed_files(spark, scratch)
    beads = unpack_arrays(files_found).where("ensemble_id = 'good'").collect()
    assert sorted((b.model_id, b.bead_idx, b.x, b.y, b.z) for b in beads) == [
        (1, 0, 0.0, 1.0, 2.0), (1, 1, 3.0, 4.0, 5.0), (2, 1, 9.0, 10.0, 11.0)]
    assert {r.ensemble_id: r.reason for r in check_packed(heads, files_found).collect()} == {
        "flat": "unreadable_array", "cut": "unreadable_array", "absent": "missing_array", "alone": "missing_head",
        "short": "model_count_mismatch", "wide": "grid_mismatch"}
