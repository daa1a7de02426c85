"""Test the corpus operators example in the README."""

from __future__ import annotations

import re
from pathlib import Path


def test_readme_example_runs(spark, small_dir, tmp_path):
    readme = (Path(__file__).parents[2] / "README.md").read_text()
    (code,) = re.findall(r"```py\n(.*?)```", readme, re.DOTALL)
    exec(code, {"spark": spark, "data": small_dir, "lake": tmp_path})
    shards_df = spark.read.parquet(str(tmp_path / "shards"))
    assert shards_df.filter("lossless").count() == shards_df.count() > 0
