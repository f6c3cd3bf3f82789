"""Formatted conversations, read back."""

from pyspark.sql import functions as F

from alertlake.llm.chat_format import format_conversations, learned_text, read_turns

SCHEMA = "conv_id bigint, turn int, role string, text string, parts string"


def test_conversations_read_back(spark):
    # Made-up turns; their texts hold the template's own control strings.
    odd = [("user", "a<turn>\\"), ("user", "</turn>b\\\\<"), ("assistant", None), ("assistant", "é<also>\n"), (None, "<says>x</turn>"), ("<turn>", "")]
    turns = [(1, i, role, text, "x") for i, (role, text) in enumerate(odd)]
    turns += [(2, i, ("user", "assistant", "assistant")[i % 3], f"t{i}\\", "x") for i in range(300)]
    turns += [(None, None, "assistant", "a", "x"), (None, 0, "assistant", "b", "x"), (None, 0, "assistant", "b", "x")]
    formatted = format_conversations(spark.createDataFrame(turns, SCHEMA).repartition(4))
    read = formatted.select("*", read_turns(F.col("text")).alias("turns"), learned_text(F.col("text"), F.col("loss_spans")).alias("learned")).collect()
    assert len(read) == 3
    for row in read:
        said = [(role or "", text or "") for conv_id, _, role, text, _ in turns if conv_id == row["conv_id"]]
        assert [tuple(t) for t in row["turns"]] == said
        assert row["learned"] == "".join(text for role, text in said if role == "assistant")
        openings = 1 + sum(a != b for (a, _), (b, _) in zip(said, said[1:]))
        assert row["text"].count("<turn>") == row["text"].count("</turn>") == openings
    assert format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
