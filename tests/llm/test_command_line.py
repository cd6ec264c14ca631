import pytest

from clubstats.llm.__main__ import JOBS, main
from clubstats.llm.jobs import read_table
from tests.llm.corpus import needs_tokenizers


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)


@pytest.mark.parametrize(
    ("job", "table", "key"),
    [
        ("document_fingerprints", "documents", "doc_id"),
        pytest.param("token_trees", "documents", "doc_id", marks=needs_tokenizers),
        ("chat_records", "conversations", "conv_id"),
    ],
)
def test_job_writes_one_row_per_key(spark, data_dir, tmp_path, job, table, key):
    main([job, "--data-dir", data_dir, "--out", str(tmp_path / "result")])
    keys = read_table(spark, data_dir, table).select(key).distinct()
    assert spark.read.parquet(str(tmp_path / "result")).count() == keys.count()
