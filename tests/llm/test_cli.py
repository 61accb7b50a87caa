import numpy as np

from skytally.llm.cli import main


def test_writes_report_to_parquet(spark, small_tables, tmp_path):
    main(
        ["url-verdicts", "--data", small_tables, "--output", str(tmp_path / "verdicts")]
    )
    verdicts = spark.read.parquet(str(tmp_path / "verdicts"))
    assert (
        verdicts.count() == spark.read.parquet(f"{small_tables}/pages.parquet").count()
    )
    assert {row.verdict for row in verdicts.where("rule = 'net/'").collect()} == {
        "block"
    }


def test_prints_token_counts(spark, tmp_path, capsys):
    np.array([*[7] * 1234, 0], "<u4").tofile(tmp_path / "tokens.bin")
    main(
        [
            "token-counts",
            "--files",
            str(tmp_path),
            "--separator",
            "0",
            "--token-bytes",
            "4",
        ]
    )
    assert "|0|0|1234|true|" in capsys.readouterr().out.replace(" ", "")
