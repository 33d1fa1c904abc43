"""Check that the README examples run."""

import re
from pathlib import Path

from lockstep.plans.job_file import JobFile
from lockstep.sources.tables import read_observations

README = (Path(__file__).parent.parent / "README.md").read_text()


def examples(language):
    return re.findall(rf"```{language}\n(.*?)```", README, flags=re.DOTALL)


def test_python_examples(spark, odd_dir, tmp_path):
    namespace = {
        "spark": spark,
        "data_dir": odd_dir,
        "observations": read_observations(spark, odd_dir),
        "results_folder": str(tmp_path),
    }
    for example in examples("python"):
        exec(example, namespace)
        assert namespace["trace"].count() > 1


def test_job_config_example(tmp_path):
    (example,) = examples("toml")
    (tmp_path / "job.toml").write_text(example)
    assert JobFile.load(tmp_path / "job.toml").source.table == "loan_observations"
