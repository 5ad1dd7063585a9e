"""The job over text files, from raw lines to its outputs."""

import os

import numpy as np
import pytest

from sparkcluster.plans.text_files import segment_text_folder
from sparkcluster.sources.lines import HEADER_PREFIX, scan_lines
from sparkcluster.sources.sinks import RunExists
from tests.brute_force import lloyd

SEEDS = [[0.0] * 8, [50.0] * 8, [900.0] * 8]


def exports(folder, bad=None):
    """Invented export files with headers at odd places; returns their points."""
    rng = np.random.default_rng(1)
    folder.mkdir()
    x = np.concatenate([rng.integers(0, 20, (30, 8)), rng.integers(40, 70, (20, 8)), rng.integers(800, 999, (9, 8)), np.zeros((5, 8), int)])
    header = f"{HEADER_PREFIX},views,up_votes,down_votes,questions,answers,comments,badges"
    for i, part in enumerate(np.array_split(x, 3)):
        lines = [header, *(",".join(map(str, row)) for row in part.tolist())]
        lines.insert(5, header)
        if bad and i == 1:
            lines.insert(7, bad)
        (folder / f"users-{i}.csv").write_text("\n".join(lines) + "\n")
    return x.astype(float)


def test_lines_carry_their_file(spark, tmp_path):
    exports(tmp_path / "in")
    lines = scan_lines(spark, str(tmp_path / "in"))
    assert lines.columns == ["value", "file_name"]
    assert {os.path.basename(r.file_name) for r in lines.select("file_name").distinct().collect()} == {f"users-{i}.csv" for i in range(3)}


def test_folder_to_all_outputs(spark, tmp_path):
    x = exports(tmp_path / "in")
    result, run_dir = segment_text_folder(spark, str(tmp_path / "in"), SEEDS, str(tmp_path / "runs"), "2026-01-01_0000")
    want = lloyd(x, SEEDS)
    assert result.sizes == np.bincount(want["labels"], minlength=3).tolist()
    assert np.allclose(result.centroids, want["centroids"])
    assert sum(result.sizes) == len(x)
    written = {name: spark.read.parquet(os.path.join(run_dir, name)) for name in ("assignments", "centroids", "cost_history")}
    assert written["assignments"].count() == len(x)
    assert written["centroids"].count() == 3
    assert np.allclose([r.cost for r in written["cost_history"].orderBy("iteration").collect()], [c for _, c, _ in want["history"]])
    with pytest.raises(RunExists):
        segment_text_folder(spark, str(tmp_path / "in"), SEEDS, str(tmp_path / "runs"), "2026-01-01_0000")


@pytest.mark.parametrize("bad", ["1,2,3", "", "1,2,3,4,5,6,7,x", " reputation,1,2,3,4,5,6,7"])
def test_one_bad_line_fails_the_job_and_leaves_nothing(spark, tmp_path, bad):
    exports(tmp_path / "in", bad or " ")
    with pytest.raises(Exception, match="users-1.csv"):
        segment_text_folder(spark, str(tmp_path / "in"), SEEDS, str(tmp_path / "runs"))
    assert not (tmp_path / "runs").exists()
