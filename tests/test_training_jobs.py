"""Tests for training jobs: holdout accuracy, early stopping, saved models and restarts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from tests.support import run_reference_query
from yardcast.plans import ablations


@pytest.fixture(scope="module")
def examples(sample_dir):
    return run_reference_query("assemble_examples", sample_dir)


@pytest.fixture(scope="module")
def held_out(examples):
    return examples.filter(pc.field("side") == "valid")


@pytest.fixture(scope="module")
def baseline(sample_dir):
    return run_reference_query("histogram_baseline", sample_dir)["valid_crps"][
        0
    ].as_py()


def assert_valid_cdfs(cdfs):
    cdfs = np.stack(cdfs)
    assert cdfs.shape[1] == 199 and cdfs.min() >= 0 and cdfs.max() <= 1
    assert (np.diff(cdfs) >= 0).all()
    np.testing.assert_allclose(cdfs[:, -1], 1)
    assert cdfs[:, 102].std() > 0


def get_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


def test_input_ablation(spark, sample_dir, examples, held_out, baseline):
    report = ablations.input_ablation(spark, sample_dir).toPandas().set_index("inputs")
    assert list(report.index) == ["none", "features", "tile", "both"]
    assert set(report.valid_rows) == {len(held_out)}
    assert set(report.train_rows) == {len(examples) - len(held_out)}
    np.testing.assert_allclose(
        report.skill, 1 - report.valid_crps / baseline, atol=1e-12
    )
    assert report.skill["none"] == 0 and report.valid_crps.is_unique
    assert min(report.skill["features"], report.skill["both"]) > 0.02


def test_augmentation_ablation(spark, sample_dir, examples, held_out, baseline):
    report = ablations.augmentation_ablation(spark, sample_dir).toPandas()
    assert len(set(zip(report.jittered, report.mirrored))) == len(report) == 4
    assert (
        report.train_rows == (len(examples) - len(held_out)) * (1 + report.mirrored)
    ).all()
    assert set(report.valid_rows) == {len(held_out)}
    assert (report.valid_crps < baseline).all() and report.valid_crps.is_unique
