"""Results follow the stored inputs and models, also within one session."""

from __future__ import annotations

import os
import shutil

from frayscope.operators import model as md
from frayscope.plans import model
from tests.conftest import writable_copy


def test_an_unreadable_pipeline_is_fitted_anew(spark, small_dir, tmp_path):
    folder = writable_copy(small_dir, str(tmp_path / "data"))
    model.save_model(spark, folder).collect()
    location = model.model_location(spark, folder)
    assert md.load_model(spark, location) is not None
    path = location.removeprefix("file://").removeprefix("file:")
    assert sorted(os.listdir(path)) == ["metadata", "pipeline"]
    shutil.move(f"{path}/pipeline/metadata", f"{path}/pipeline/moved")
    assert md.load_model(spark, location) is None
