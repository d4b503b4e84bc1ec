"""Jobs learn from the labels in a corpus folder. The tokens and addresses here are made up for the tests."""

from hashlib import md5

from blotter.llm import jobs
from tests.llm.made_up import documents
from tests.support import assert_rows


def test_secret_labels_override_default_training_data(spark, tmp_path):
    def make_finding(index: int) -> tuple[str, str, bool]:
        text = f"token={md5(bytes([index])).hexdigest()}"
        return text, ("deploy/keys.py", "tests/keys.py")[index % 2], bool(index % 2)

    labels_df = spark.createDataFrame(
        map(make_finding, range(60)), "text string, path string, is_secret boolean"
    )
    labels_df.write.parquet(f"{tmp_path}/secret_labels.parquet")
    rows = [
        (doc_id, make_finding(doc_id)[0], None, make_finding(doc_id)[1])
        for doc_id in (100, 101)
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows(
        jobs.secret_findings(spark, str(tmp_path)).select("doc_id", "is_secret"),
        [(100, False), (101, True)],
    )


def test_url_labels_override_seed_words(spark, tmp_path):
    labels = [("http://garden.test/", True), ("http://casino.test/", False)]
    spark.createDataFrame(labels, "url string, blocked boolean").write.parquet(
        f"{tmp_path}/url_labels.parquet"
    )
    pages = [
        (1, "http://bestgarden.test/", "<p>best garden</p>"),
        (2, "http://bestcasino.test/", "<p>best casino</p>"),
    ]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert_rows(
        jobs.url_verdicts(spark, str(tmp_path)).select("page_id", "verdict"),
        [(1, "block"), (2, "allow")],
    )
