import pytest
from pyspark.errors import AnalysisException

from clickmill.llm import plans
from clickmill.llm.__main__ import main
from tests.compare import assert_same_rows
from tests.llm.test_plans import EXPECTED_SCHEMAS


def test_writes_plan_output_and_refuses_to_overwrite(spark, sample_data, tmp_path):
    output_dir = str(tmp_path / "counts")
    main(["token_counts", sample_data, output_dir])
    with pytest.raises(AnalysisException, match="already exists"):
        main(["token_counts", sample_data, output_dir])
    assert_same_rows(
        spark.read.parquet(output_dir), plans.token_counts(spark, sample_data)
    )


def test_help_lists_every_plan(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {plan.__name__ for plan in EXPECTED_SCHEMAS} <= set(
        capsys.readouterr().out.split()
    )
