"""Training text from chat event logs.

A log holds one row per event: a message appears (`start`), grows by streamed
pieces (`delta`), is rewritten by its author (`edit`) or is generated anew
(`regenerate`, after which the old text no longer counts). `fold_events` rebuilds
the final messages and `render` writes each conversation as one text with turn
marks and the places a model is trained on. `read_back` undoes the rendering.

Everything is DataFrame functions. Events are folded per message before messages
are gathered per conversation, so only final texts meet in one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, END = "<|turn|>", "<|end|>"

# Control strings of common chat templates, this one's included: a bracket, any
# backslashes that earlier escaping put there, and the rest of the string.
_CONTROL = r"(/?s>|/?INST\]|</?SYS>>|\|[^|<>\n]*\|>)"
_PLAIN, _ESCAPED = rf"([<\[])(\\*){_CONTROL}", rf"([<\[])\\(\\*){_CONTROL}"


def escape(text: Column) -> Column:
    """Put one backslash into every control string, so that none is left intact."""
    return F.regexp_replace(text, _PLAIN, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def _role_mark(role: Column) -> Column:
    for plain, code in (("%", "%25"), ("\n", "%0A"), ("<", "%3C")):
        role = F.replace(role, F.lit(plain), F.lit(code))
    return role


def _role_name(mark: Column) -> Column:
    for plain, code in (("<", "%3C"), ("\n", "%0A"), ("%", "%25")):
        mark = F.replace(mark, F.lit(code), F.lit(plain))
    return mark


def fold_events(events: DataFrame) -> DataFrame:
    """(conv_id, message, role, text, position) from (conv_id, seq, message, kind, role, text).

    Pieces are joined in the order of `seq` from the last `edit` or `regenerate` on;
    pieces with equal `seq` follow their text. A message stands where its first event
    stood. Null texts count as empty, a null role as an empty one, and events without
    a `seq` come first. Messages with a null id in one conversation are one message.
    """
    event = F.struct(F.coalesce("seq", F.lit(-1 << 62)).alias("seq"),
                     F.coalesce(F.col("kind").isin("edit", "regenerate"), F.lit(False)).alias("resets"),
                     F.coalesce("text", F.lit("")).alias("text"))
    gathered = (events.groupBy("conv_id", "message")
                .agg(F.array_sort(F.collect_list(event)).alias("_events"),
                     F.min(F.coalesce("seq", F.lit(-1 << 62))).alias("position"),
                     F.coalesce(F.min("role"), F.lit("")).alias("role"),
                     F.max(F.when(event["resets"], event["seq"])).alias("_reset")))
    lasting = F.filter("_events", lambda e: F.col("_reset").isNull() | (e["seq"] > F.col("_reset"))
                       | ((e["seq"] == F.col("_reset")) & e["resets"]))
    return gathered.select("conv_id", "message", "role",
                           F.array_join(F.transform(lasting, lambda e: e["text"]), "").alias("text"),
                           "position")


def render(messages: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """(conv_id, formatted, loss) with one row per conversation.

    `formatted` is the marked-up conversation, messages ordered by position, then role
    and text. `loss` lists the trained stretches as (turn, start, length) in code points,
    `start` counted from 0 at the beginning of the turn: the text of every message of
    `learned_role`, without any marks. A conversation exists once it has a message.
    """
    turns = (messages.groupBy("conv_id")
             .agg(F.array_sort(F.collect_list(F.struct("position", "role", "text"))).alias("_turns"))
             .select("conv_id", F.transform("_turns", lambda t: F.struct(
                 F.concat(F.lit(TURN), _role_mark(t["role"]), F.lit("\n")).alias("head"),
                 escape(t["text"]).alias("body"),
                 (t["role"] == learned_role).alias("learned"))).alias("_turns")))
    spans = F.transform("_turns", lambda t, i: F.struct(
        i.alias("turn"), F.char_length(t["head"]).alias("start"),
        F.char_length(t["body"]).alias("length"), t["learned"].alias("learned")))
    return turns.select(
        "conv_id",
        F.array_join(F.transform("_turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
        .alias("formatted"),
        F.transform(F.filter(spans, lambda s: s["learned"]),
                    lambda s: F.struct(s["turn"], s["start"], s["length"])).alias("loss"))


def read_back(rendered: DataFrame) -> DataFrame:
    """(conv_id, turns, learned): the roles and texts that `formatted` holds.

    `turns` lists (role, text) in order and `learned` the texts that `loss` marks,
    both unescaped.
    """
    parts = rendered.select("conv_id", "loss",
                            F.split("formatted", r"<\|end\|>").alias("_parts"))
    turns = F.transform(F.slice("_parts", F.lit(1), F.size("_parts") - 1), lambda p: F.struct(
        _role_name(F.substring_index(F.substring(p, len(TURN) + 1, 1 << 30), "\n", 1)).alias("role"),
        unescape(F.substring(p, F.locate("\n", p) + 1, F.lit(1 << 30))).alias("text")))
    learned = F.transform("loss", lambda s: unescape(
        F.substring(F.get("_parts", s["turn"]), s["start"] + 1, s["length"])))
    return parts.select("conv_id", turns.alias("turns"), learned.alias("learned"))


def chat_digests(rendered: DataFrame) -> DataFrame:
    """One row per conversation with sizes and SHA-256 digests of what was rendered.

    `turns_sha256` covers role, line feed, text and line feed of each turn, and
    `loss_sha256` all trained texts joined without separator; both are read back from
    the formatted text, so they prove that nothing was lost on the way.
    """
    read = read_back(rendered).join(
        rendered.select("conv_id", F.char_length("formatted").cast("long").alias("formatted_chars")),
        "conv_id")
    script = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (read.withColumn("_loss", F.array_join("learned", ""))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(script, 256).alias("turns_sha256"),
                    F.char_length("_loss").cast("long").alias("loss_chars"),
                    F.sha2("_loss", 256).alias("loss_sha256"), "formatted_chars"))
