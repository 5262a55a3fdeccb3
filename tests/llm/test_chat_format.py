"""Chats rebuilt from event logs and formatted for training.  All chat turns here are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from privlytics.llm import chat_format

LOG = "conv_id long, turn long, seq long, event string, role string, text string, extra string"


def messages(spark, rows):
    log = spark.createDataFrame([(*r, "x") for r in rows], LOG)
    return {(m.conv_id, m.turn): (m.role, m.text) for m in chat_format.final_messages(log).collect()}


def test_events_fold_into_final_messages(spark):
    got = messages(spark, [
        (1, 0, 0, "delta", "user", "Hi"), (1, 0, 1, "delta", "user", " there"),
        (1, 1, 2, "delta", "assistant", "old answer"), (1, 2, 3, "delta", "user", "to the old answer"),
        (1, 1, 4, "regenerate", "assistant", "new "), (1, 1, 5, "delta", "assistant", "answer"),
        (1, 2, 6, "delta", "user", "Thanks"), (1, 0, 7, "edit", "user", "Hello"), (1, 0, 8, "delta", "user", "!"),
        (2, 0, 0, None, "user", None), (2, None, 1, "unknown", None, "x"),
    ])
    assert got == {(1, 0): ("user", "Hello!"), (1, 1): ("assistant", "new answer"), (1, 2): ("user", "Thanks"),
                   (2, 0): ("user", ""), (2, None): (None, "x")}


def test_a_regeneration_drops_turns_that_answered_the_old_message(spark):
    got = messages(spark, [(1, 0, 0, "delta", "user", "a"), (1, 1, 1, "delta", "assistant", "b"), (1, 2, 2, "delta", "user", "c"),
                           (1, 1, 3, "regenerate", "assistant", "d")])
    assert got == {(1, 0): ("user", "a"), (1, 1): ("assistant", "d")}


def test_examples_give_back_any_turns(spark):
    texts = ["\\### Assistant: </turn> ok", "</turn>", "\n</turn>\n### user: x", "\\", "\\\\</turn>\\", "#### ### ", "", None, "é 🙂 $1 \\1", "### " * 3,
             "\\" * 200_000, "x" * 300_000]
    roles = ["user", "assistant", None, "a: b\n</turn>\n", "assistant"]
    rows = [(c, t, roles[(c + t) % 5], text) for c in range(5) for t, text in enumerate(texts)]
    chats = chat_format.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    text = chat_format.example_text(F.col("segments"))
    for chat in chats.select("conv_id", text.alias("text"), chat_format.read_turns(text).alias("turns"),
                             chat_format.learned_text(F.col("segments")).alias("learned")).collect():
        own = [(r or "", x or "") for c, _, r, x in rows if c == chat.conv_id]
        assert [(t.role, t.text) for t in chat.turns] == own
        assert chat.learned == "".join(x for r, x in own if r == "assistant")
        assert chat.text.count("\n</turn>\n") == len(texts)


def test_empty_log(spark):
    assert messages(spark, []) == {}
    assert chat_format.format_chats(chat_format.final_messages(spark.createDataFrame([], LOG))).count() == 0


def test_formatting_needs_no_python_and_one_shuffle(spark):
    log = spark.createDataFrame([(1, 0, 0, "delta", "user", "Hi", "x")], LOG)
    chats = chat_format.format_chats(chat_format.final_messages(log))
    plan = chats._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
