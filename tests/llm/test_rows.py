"""Tests for selecting and deduplicating wide rows by key."""

from daybook.llm.rows import deduplicate_selected_keys, build_row_key
from daybook.sources.scratch import ScratchDir
from tests.llm.support import documents, get_physical_plan
from tests.support import session_settings


def test_rows_and_keys_are_each_shuffled_once(spark):
    docs = documents(spark, ["a", "a", "b", None], [1, 1, 1, None])
    key = build_row_key("doc_id", "text")
    selected_keys = ScratchDir(spark).store(
        docs.filter("text IS DISTINCT FROM 'b'").select(key.alias("key"))
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df = deduplicate_selected_keys(docs, key, selected_keys)
        assert get_physical_plan(deduplicated_df).count("Exchange") == 2
        assert sorted(str(row.text) for row in deduplicated_df.collect()) == [
            "None",
            "a",
        ]
