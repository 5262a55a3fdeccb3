"""Training text of chats, rebuilt from the log of what happened in them.

A chat application stores events, not final messages: an answer arrives in
pieces, a message is edited, an answer is generated anew.  The log is dealt by
conversation and sorted by sequence number, its events are folded into the
messages that count in the end, and these are rendered with turn marks.

Everything runs on Spark's own functions.  One shuffle by conversation serves all
steps.  A conversation becomes one row, so its text must fit into one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START = "### "
TURN_END = "</turn>"
# A mark, with all backslashes before it.  The first part keeps long runs of backslashes from being read again and again.
MARK = rf"(?<!\\)(\\*+(?:{TURN_START}|{TURN_END}))"
ESCAPED_MARK = rf"(?<!\\)\\(\\*+(?:{TURN_START}|{TURN_END}))"


def escape_marks(text: Column) -> Column:
    """``text`` with a backslash before every turn mark in it; :func:`unescape_marks` takes them away again."""
    return F.regexp_replace(text, MARK, r"\\$1")


def unescape_marks(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED_MARK, "$1")


def final_messages(log: DataFrame) -> DataFrame:
    """The messages that a log of chat events leaves: ``conv_id``, ``turn``, ``role``, ``text``.

    ``log`` has ``conv_id``, ``turn`` (the message's place in the conversation),
    ``seq`` (order of events in the conversation), ``event``, ``role`` and ``text``:

    * ``delta`` adds its text to the message,
    * ``edit`` replaces the message's text,
    * ``regenerate`` starts the message anew with its text, and drops the later
      turns written until then, as they answered the old message.

    A null text is empty.  A null ``event`` or another one counts as ``delta``.  The
    role is that of the message's last event.  Events with equal ``seq`` are taken in
    order of their text.  Null conversations, turns and roles are values like any
    other, null turns first.  Other columns are ignored.
    """
    events = log.select("conv_id", "turn", "seq", F.coalesce("event", F.lit("delta")).alias("event"), "role",
                        F.coalesce("text", F.lit("")).alias("text")).repartition("conv_id")
    restart = F.when(F.col("event") == "regenerate", F.col("seq"))
    earlier_turns = Window.partitionBy("conv_id").orderBy("turn").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    message = Window.partitionBy("conv_id", "turn")
    # The running maximum has the own turn in it, so regenerations of the turn itself drop its old text by the same rule.
    events = events.withColumn("restarted", F.max(restart).over(earlier_turns)).where(
        F.col("restarted").isNull() | (F.col("seq") >= F.col("restarted")))
    replaced = F.max(F.when(F.col("event") == "edit", F.col("seq"))).over(message)
    events = events.withColumn("replaced", replaced).where(F.col("replaced").isNull() | (F.col("seq") >= F.col("replaced")))
    parts = F.sort_array(F.collect_list(F.struct("seq", "text", "role")))
    return events.groupBy("conv_id", "turn").agg(parts.alias("parts")).select(
        "conv_id", "turn", F.element_at("parts", -1)["role"].alias("role"),
        F.array_join(F.col("parts.text"), "").alias("text"))


def format_chats(messages: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One training example per conversation: ``conv_id`` and its ``segments``.

    The segments' texts, joined, are the example; those with ``loss`` are what a
    model learns to write, the messages of ``learned_role`` without their marks.
    Marks inside messages are escaped.  A null role or text is written as an empty one.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    name = F.url_encode(role)  # A colon ends the role in the turn's first mark, so roles hold none.
    turns = messages.select("conv_id", F.struct(
        "turn", name.alias("name"), escape_marks(text).alias("text"), (role == learned_role).alias("loss")).alias("m"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    return turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("m")).alias("turns")).select(
        "conv_id", F.flatten(F.transform("turns", lambda m: F.array(
            segment(F.concat(F.lit(TURN_START), m["name"], F.lit(": ")), F.lit(False)), segment(m["text"], m["loss"]),
            segment(F.lit(f"\n{TURN_END}\n"), F.lit(False))))).alias("segments"))


def example_text(segments: Column) -> Column:
    """The whole text of a training example."""
    return F.array_join(segments["text"], "")


def read_turns(text: Column) -> Column:
    """The turns (``role``, ``text``) of a training example's text, as they were before formatting."""
    # No message holds a closing mark without a backslash before it, so one on a line of its own ends a turn.
    turns = F.filter(F.split(text, f"\n{TURN_END}\n"), lambda t: t != "")

    def turn(t: Column) -> Column:
        name = F.substring_index(t, ": ", 1)
        role = F.url_decode(F.substr(name, F.lit(len(TURN_START) + 1)))
        return F.struct(role.alias("role"), unescape_marks(F.substr(t, F.length(name) + 3)).alias("text"))

    return F.transform(turns, turn)


def learned_text(segments: Column) -> Column:
    """All text under the loss of an example, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape_marks(s["text"])), "")
