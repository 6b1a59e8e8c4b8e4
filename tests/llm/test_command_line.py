from scorelake.llm.__main__ import main
from scorelake.llm.queries import read_documents
from tests.llm.corpus import collect_sorted, create_documents_df


def test_job_writes_one_row_per_document(spark, tiny_dir, out):
    main(["exact_copies", "--input-dir", tiny_dir, "--save", out])
    assert collect_sorted(spark.read.parquet(out), "doc_id") == collect_sorted(
        read_documents(spark, tiny_dir), "doc_id"
    )


def test_job_parameters_are_exposed_as_cli_options(spark, tmp_path, out):
    create_documents_df(
        spark, [(i, "text", "abc"[i % 3]) for i in range(30)]
    ).write.parquet(str(tmp_path / "documents.parquet"))
    main(
        [
            "source_schedule",
            "--input-dir",
            str(tmp_path),
            "--weights",
            "a=3,*=1",
            "--block-size",
            "2",
            "--save",
            out,
        ]
    )
    assert set(collect_sorted(spark.read.parquet(out), "source", "target_share")) == {
        ("a", 0.75),
        ("b", 0.25),
        ("c", 0.25),
    }
