"""Repacking raw model files: clean ensembles pack, dirty ones are rejected whole.

All file contents here are made up for the test.
"""

import pytest

from spatialep.plans import repack

ROOT = "/archive"
COLS = ["group_PDB", "id", "type_symbol", "label_atom_id", "label_alt_id", "label_comp_id", "label_asym_id",
        "label_entity_id", "label_seq_id", "pdbx_PDB_ins_code", "Cartn_x", "Cartn_y", "Cartn_z"]


def cif(coords, magic="data_3dnome", style="{:.3f}"):
    head = [magic, "#", "_entry.id model", "_struct.title test", "_entry.id model_final", "#", "loop_"]
    head += [f"_atom_site.{c}" for c in COLS]
    rows = [f"ATOM {i + 1} C CA . ALA A 1 {i + 1} ? " + " ".join(style.format(v) for v in xyz)
            for i, xyz in enumerate(coords)]
    return "\n".join(head + rows) + "\n"


def grid(n, first=1000, res=500):
    return "\n".join([str(n)] + [f"{i + 1} chr1 1 {first + i * res}" for i in range(n)]) + "\n"


def model_files(spark, ensembles):
    rows = []
    for directory, models in ensembles.items():
        for mid, spec in models.items():
            stem = f"{ROOT}/{directory}/loops_T_{mid}.hcm"
            rows.append((stem, ""))
            if spec.get("cif", True):
                rows.append((stem + ".smooth.cif", cif(spec["coords"], spec.get("magic", "data_3dnome"),
                                                       spec.get("style", "{:.3f}"))))
            if spec.get("txt", True):
                rows.append((stem + ".smooth.txt", grid(len(spec["coords"]))))
    return spark.createDataFrame(rows, "path string, content string")


def coords(n, base):
    return [(base + i, base - i, 0.5 * i) for i in range(n)]


def test_clean_ensemble_packs_in_numeric_model_order(spark):
    files = model_files(spark, {"a/ok": {2: {"coords": coords(3, 1)}, 10: {"coords": coords(3, 5)}}})
    out = repack.repack(files, ROOT)
    beads = {(r.model_id, r.bead_idx): (r.x, r.y, r.z) for r in out["beads"].collect()}
    assert sorted(beads) == [(2, 0), (2, 1), (2, 2), (10, 0), (10, 1), (10, 2)]
    assert beads[(10, 2)] == pytest.approx((7.0, 3.0, 1.0))
    head = out["heads"].first()
    assert (head.ensemble_id, head.first_bin, head.last_bin, head.resolution, head.model_count) == (
        "a_ok", 1000, 2000, 500, 2)
    assert out["rejected"].count() == 0


def test_whole_number_coordinates_parse(spark):
    files = model_files(spark, {"b": {1: {"coords": [(12, 3, 4)], "style": "{:.1f}"}}})
    assert repack.repack(files, ROOT)["beads"].first().x == 12.0


@pytest.mark.parametrize("bad,reason", [
    ({"magic": "data_pdbx"}, "bad_first_line"),
    ({"txt": False}, "missing_sidecar"),
    ({"cif": False}, "missing_sidecar"),
    ({"coords": coords(2, 1)}, "unequal_bead_counts"),
])
def test_dirty_ensembles_are_rejected_whole(spark, bad, reason):
    m2 = {"coords": coords(3, 4), **bad}
    files = model_files(spark, {"c/bad": {1: {"coords": coords(3, 1)}, 2: m2}, "c/good": {1: {"coords": coords(3, 1)}}})
    out = repack.repack(files, ROOT)
    assert [(r.ensemble_id, r.reason) for r in out["rejected"].collect()] == [("c_bad", reason)]
    assert {r.ensemble_id for r in out["beads"].select("ensemble_id").distinct().collect()} == {"c_good"}


def test_written_store_round_trips(spark, scratch):
    files = model_files(spark, {"e/x": {1: {"coords": coords(4, 1)}, 2: {"coords": coords(4, 2)}}})
    out = repack.repack(files, ROOT)
    paths = repack.write_packed(out, f"{scratch}/store")
    back = spark.read.parquet(paths["beads"]).select("ensemble_id", "model_id", "bead_idx", "x", "y", "z")
    assert back.exceptAll(out["beads"]).count() == 0 and back.count() == 8
    assert spark.read.parquet(paths["heads"]).count() == 1
