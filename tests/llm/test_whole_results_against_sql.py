"""Compare the full output of corpus jobs with reference queries, for jobs that can be expressed in SQL."""

from importlib.resources import files

import pyarrow.parquet as pq

from blotter.llm.chat import audit_chats
from blotter.llm.jobs import formatted_chats, phrase_collocations
from tests.llm.made_up import documents
from tests.llm.test_chat import adversarial_rows, make_turns_df
from tests.llm.test_collocations import make_corpus
from tests.support import assert_matches_sql


def read_sql_resource(name: str) -> str:
    return (files("blotter.llm") / name).read_text("utf-8")


def test_collocations_match_reference_sql(spark, sample, tmp_path):
    pq.write_table(
        documents(spark, make_corpus()).select("text", "lang").toArrow(),
        tmp_path / "documents.parquet",
    )
    for data_dir in (sample, str(tmp_path)):
        ranked_df = phrase_collocations(spark, data_dir)
        assert not ranked_df.isEmpty()
        assert_matches_sql(
            ranked_df, data_dir, read_sql_resource("ranked_collocations.sql")
        )


def test_chat_audit_matches_reference_sql(spark, sample, tmp_path):
    turns_df = make_turns_df(spark, adversarial_rows()).select(
        "conv_id", "turn", "role", "text"
    )
    pq.write_table(turns_df.toArrow(), tmp_path / "conversations.parquet")
    for data_dir in (sample, str(tmp_path)):
        assert_matches_sql(
            audit_chats(formatted_chats(spark, data_dir)),
            data_dir,
            read_sql_resource("chat_digests.sql"),
        )
