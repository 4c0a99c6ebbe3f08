"""Smoke test for the README example."""

import re
from pathlib import Path


def test_readme_example_runs(spark, small_dir, capsys):
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    (example,) = re.findall(r"```python\n(.*?)```", readme, flags=re.DOTALL)
    exec(example, {"spark": spark, "input_folder": small_dir})
    stdout = capsys.readouterr().out
    assert "zone_name" in stdout and "ridge" in stdout
