import pytest
from pyspark.sql.functions import col, raise_error, when

from cartlake.llm.stages import count_retained_by_stage, run_stages
from tests.comparing import assert_rows_equal
from tests.llm.texts import documents


def test_failed_run_resumes_from_incomplete_stage(spark, tmp_path):
    data_dir = str(tmp_path / "corpus")
    output_dir = str(tmp_path / "prepared")
    started_stages = []
    documents(spark, ["a", "b", "c", None]).write.parquet(
        f"{data_dir}/documents.parquet"
    )

    def make_stage(name, condition):
        def filter_docs(spark, docs_df, data_dir):
            started_stages.append(name)
            return docs_df.where(condition)

        return name, filter_docs

    not_null_stage = make_stage("filled", "text IS NOT NULL")
    failing_condition = when(
        col("doc_id") == 2, raise_error("the stage breaks off")
    ).otherwise(True)
    with pytest.raises(Exception, match="the stage breaks off"):
        run_stages(
            spark,
            [not_null_stage, make_stage("later", failing_condition)],
            data_dir,
            output_dir,
        )

    stages = [not_null_stage, make_stage("later", "doc_id > 0")]
    assert_rows_equal(
        run_stages(spark, stages, data_dir, output_dir).select("text"), [("b",), ("c",)]
    )
    assert started_stages == ["filled", "later", "later"]
    assert_rows_equal(
        count_retained_by_stage(spark, stages, data_dir, output_dir), [("web", 4, 3, 2)]
    )
    for conflicting_args in ((stages[::-1], data_dir), (stages, str(tmp_path))):
        with pytest.raises(FileExistsError, match="another run"):
            run_stages(spark, *conflicting_args, output_dir)
