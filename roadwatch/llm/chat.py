"""Chat transcripts as training text, checked by reading them back.

A conversation becomes one text in which marks open and close each turn. The text is
parsed again and the recovered turns are compared with the source. A turn that does not
come back as it was, because it holds a control string itself, is escaped and rendered again. Escaping
puts a backslash into every mark (``<|`` becomes ``<\\|``, and so on for what is already
escaped), and the parser takes one out, so any text survives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.common import computed_once

START, END = "<|im_start|>", "<|im_end|>\n"
CONTROL = r"<\|[^<>|\s]+\|>"  # what a tokenizer may read as a control token
LEARNED_ROLE = "assistant"  # the loss covers this role's texts


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def rendered(turn: Column) -> Column:
    return F.concat(F.lit(START), turn["role"], F.lit("\n"), turn["text"], F.lit(END))


def parsed(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of ``role, text``: what stands between
    each start mark and the next control string of any name. The role is the first line,
    without its escapes for line breaks."""
    pieces = F.split(formatted, r"<\|im_start\|>")
    bodies = F.transform(F.slice(pieces, 2, 2_000_000_000), lambda p: F.split(p, CONTROL)[0])
    return F.transform(
        bodies,
        lambda b: F.struct(
            _plain_role(unescaped(F.substring_index(b, "\n", 1))).alias("role"),
            unescaped(F.substring(b, F.locate("\n", b) + 1, F.lit(2_000_000_000))).alias("text"),
        ),
    )


def _one_line_role(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _plain_role(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def formatted_chats(turns: DataFrame) -> DataFrame:
    """Per conversation: ``conv_id, formatted, loss, round_trip``.

    ``turns`` has ``conv_id, turn, role, text``. Turns stand in the order of ``turn``, null
    first; ties are ordered by role and text, and repeated rows stay. A null role or text is
    empty. ``loss`` is the loss mask: the spans of the formatted text to learn from, as an array of
    ``start, end`` in code points, end exclusive. ``round_trip`` tells that the text reads back
    as the source turns.
    """
    source = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(source)).alias("turns"))
    chats = chats.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))

    def written(t: Column) -> Column:
        return F.struct(escaped(_one_line_role(t["role"])).alias("role"), t["text"].alias("text"))

    def kept(t: Column) -> Column:
        """The turn as written, with its text escaped if it does not come back alone."""
        back = parsed(rendered(written(t)))
        same = (F.size(back) == 1) & (back[0]["text"] == t["text"])
        return F.struct(written(t)["role"].alias("role"), F.when(same, t["text"]).otherwise(escaped(t["text"])).alias("text"))

    plain = computed_once(chats, kept=F.transform("turns", written))
    plain = computed_once(plain, back=parsed(F.array_join(F.transform("kept", rendered), "")))
    kept_turns = F.when(F.col("back") == F.col("turns"), F.col("kept")).otherwise(F.transform("turns", kept))
    checked = computed_once(plain.select("conv_id", "turns", kept_turns.alias("written")), formatted=F.array_join(F.transform("written", rendered), ""))
    return checked.select("conv_id", "formatted", loss_mask(F.col("written")).alias("loss"), (parsed(F.col("formatted")) == F.col("turns")).alias("round_trip"))


def loss_mask(turns: Column) -> Column:
    """Where the texts of ``LEARNED_ROLE`` stand among the rendered ``turns``."""
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def passed(so_far: Column, turn: Column) -> Column:
        end = so_far["at"] + F.length(rendered(turn))
        span = F.struct((end - len(END) - F.length(turn["text"])).alias("start"), (end - len(END)).alias("end"))
        return F.struct(end.alias("at"), F.when(turn["role"] == LEARNED_ROLE, F.array_append(so_far["spans"], span)).otherwise(so_far["spans"]).alias("spans"))

    return F.aggregate(turns, nothing, passed, lambda s: s["spans"])


def chat_digests(chats: DataFrame) -> DataFrame:
    """What the formatted texts say, read back from them alone: the number and digest of
    the turns, and the length and digest of the text under the loss mask."""
    read = computed_once(chats, turns=parsed(F.col("formatted")))
    learned = F.array_join(F.transform("loss", lambda s: unescaped(F.substring(F.col("formatted"), s["start"] + 1, s["end"] - s["start"]))), "")
    read = computed_once(read, learned=learned)
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "round_trip",
    )
