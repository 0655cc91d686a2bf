"""Conversations formatted as training windows with a loss mask.

A conversation is cut into windows of a token budget at its turns. Half the
budget is for new turns; a quarter each is for what a window repeats: the
system turn that opens the conversation, and the last turns before the window.
Prefix sums of the turns' tokens decide where the windows lie: a window ends
only where the next turn does not fit. So that a conversation of any length is
cut in parallel, it is divided by its running total into sections of
:data:`SECTION_WINDOWS` full windows, and each section is cut by itself. The
last window of a section then takes in the first of the next if both fit into
one, so no two neighbours are left that would.

Only assistant texts that are new in their window count for the loss, so every
one counts exactly once. Control strings inside roles and texts are escaped
and come back unchanged from :func:`parse_window`.

Turns with equal numbers keep their order in the input, and repeated rows are
turns of their own. Null texts and roles are empty, a null conversation id is a
conversation, and an empty table gives no windows. A system turn or single turn
too long for its share is not repeated or fills a longer window; no text is cut.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.mixing import word_count
from contrail.llm.ordering import running_totals
from contrail.scratch import saved

BUDGET = 1_024
HISTORY_TURNS = 3

# What a turn costs besides its words.
TURN_TOKENS = 4

# Full windows of new turns in a section. With three or more, a section that is a
# single short window can never be joined with both of its neighbours.
SECTION_WINDOWS = 16

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"
_TURNS = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>\n", re.DOTALL)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def escaped(text):
    """Text in which no control string can begin; backslashes mark what was changed."""
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.replace(doubled, F.lit("<|"), F.lit("<\\|"))


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def parse_window(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted window."""
    return [(unescape(role), unescape(body)) for role, body in _TURNS.findall(text)]


def assign_windows(turns: DataFrame, share: int) -> DataFrame:
    """Add first_turn, the place of the first turn in each turn's window of up to ``share`` new tokens.

    ``turns`` has conversation, place, begin (tokens before the turn) and tokens.
    """
    turns = turns.withColumn("section", F.floor(F.col("begin") / (SECTION_WINDOWS * share)))
    end = (F.col("begin") + F.col("tokens")).alias("end")
    own = F.sort_array(F.collect_list(F.struct("place", "begin", end)))
    starts = F.aggregate(
        "own",
        F.slice("own", 1, 1),
        lambda found, turn: F.when(
            turn["end"] - F.element_at(found, -1)["begin"] > share, F.concat(found, F.array(turn))
        ).otherwise(found),
    )
    sections = saved(
        turns.groupBy("conversation", "section")
        .agg(own.alias("own"))
        .withColumn("starts", starts)
        .select(
            "conversation",
            "section",
            "starts.place",
            F.coalesce(F.get("starts", F.lit(1))["begin"], F.element_at("own", -1)["end"]).alias("first_end"),
            F.element_at("starts", -1).alias("last"),
        )
        .withColumnRenamed("place", "starts")
    )
    before = sections.select("conversation", (F.col("section") + 1).alias("section"), F.col("last").alias("open"))
    joined = F.col("first_end") - F.col("open.begin") <= share
    rest = F.slice("starts", F.lit(2), F.size("starts"))
    cuts = sections.join(before, ["conversation", "section"], "left").select(
        "conversation",
        "section",
        F.when(joined, F.concat(F.array("open.place"), rest)).otherwise(F.col("starts")).alias("starts"),
    )
    first_turn = F.array_max(F.filter("starts", lambda start: start <= F.col("place")))
    return turns.join(cuts, ["conversation", "section"]).withColumn("first_turn", first_turn).drop("section", "starts")


def format_conversations(df: DataFrame, budget: int = BUDGET, history_turns: int = HISTORY_TURNS) -> DataFrame:
    """Windows of the conversations in ``df`` (conv_id, turn, role, text).

    Returns conv_id, first_turn (place of the window's first new turn), repeated
    (number of turns at its start that earlier windows had), text, and loss, the
    code point ranges of the text that are trained on.
    """
    repeated_share = budget // 4
    new_share = budget - 2 * repeated_share
    turns = df.select(
        F.struct("conv_id").alias("conversation"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        (word_count("text") + TURN_TOKENS).alias("tokens"),
        F.lit(1).alias("one"),
    )
    placed = running_totals(turns, ["turn"], {"begin": "tokens", "place": "one"}, ["conversation"]).drop("turn", "one")
    new = saved(assign_windows(saved(placed), new_share))
    turns = new.drop("first_turn")
    content = ["conversation", "first_turn", "place", "repeated", "role", "text"]

    opening = turns.where((F.col("place") == 0) & (F.col("role") == "system") & (F.col("tokens") <= repeated_share))
    later = new.where("place = first_turn AND place > 0").select(
        "conversation", "first_turn", F.col("begin").alias("window_begin")
    )
    system = later.join(opening, "conversation").withColumn("repeated", F.lit(True))
    back = F.sequence(F.greatest(F.col("first_turn") - history_turns, F.lit(0)), F.col("first_turn") - 1)
    history = (
        later.select("conversation", "first_turn", "window_begin", F.explode(back).alias("place"))
        .join(turns, ["conversation", "place"])
        .where(F.col("window_begin") - F.col("begin") <= repeated_share)
        .where((F.col("place") > 0) | (F.col("role") != "system"))
        .withColumn("repeated", F.lit(True))
    )

    in_window = Window.partitionBy("conversation", "first_turn").orderBy("place")
    head = F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(TEXT))
    pieces = (
        new.withColumn("repeated", F.lit(False))
        .select(*content)
        .unionByName(system.select(*content))
        .unionByName(history.select(*content))
        .select(*content[:4], "role", head.alias("head"), escaped(F.col("text")).alias("body"))
        .withColumn("piece", F.concat("head", "body", F.lit(END)))
        .withColumn("end", F.sum(F.length("piece")).over(in_window) - len(END))
    )
    trained = (F.col("role") == "assistant") & ~F.col("repeated")
    ranges = F.when(trained, F.struct((F.col("end") - F.length("body")).alias("start"), F.col("end").alias("end")))
    return (
        pieces.groupBy("conversation", "first_turn")
        .agg(
            F.count_if("repeated").alias("repeated"),
            F.sort_array(F.collect_list(F.struct("place", "piece"))).alias("pieces"),
            F.sort_array(F.collect_list(ranges)).alias("loss"),
        )
        .select("conversation.conv_id", "first_turn", "repeated", F.array_join("pieces.piece", "").alias("text"), "loss")
    )


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests per conversation of a partition sorted by conversation and window, window by window."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    current = None

    def answer() -> pa.RecordBatch:
        conversation, turns, digest, characters, trained, length = current
        row = (conversation, turns, digest.hexdigest(), characters, trained.hexdigest(), length)
        return pa.RecordBatch.from_pylist([dict(zip(names, row))], schema)

    schema = None
    for batch in batches:
        if schema is None:
            kinds = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            schema = pa.schema(list(zip(names, kinds)))
        for row in batch.to_pylist():
            if current is None or current[0] != row["conv_id"]:
                if current is not None:
                    yield answer()
                current = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            text = row["text"]
            for role, body in parse_window(text)[row["repeated"] :]:
                current[1] += 1
                current[2].update(f"{role}\n{body}\n".encode())
            for span in row["loss"]:
                body = unescape(text[span["start"] : span["end"]])
                current[3] += len(body)
                current[4].update(body.encode())
            current[5] += len(text)
    if current is not None:
        yield answer()


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What formatted windows say about each conversation, to compare with its source.

    Digests of all new turns and of all text under the loss mask, in order,
    without ever holding more than one window.
    """
    fields = [
        T.StructField("conv_id", windows.schema["conv_id"].dataType),
        T.StructField("n_turns", T.LongType()),
        T.StructField("turns_sha256", T.StringType()),
        T.StructField("loss_chars", T.LongType()),
        T.StructField("loss_sha256", T.StringType()),
        T.StructField("formatted_chars", T.LongType()),
    ]
    ordered = windows.repartition("conv_id").sortWithinPartitions("conv_id", "first_turn")
    return ordered.mapInArrow(_read_back, T.StructType(fields))
