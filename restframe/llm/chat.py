"""Conversations as training windows of a token budget, with a loss mask, in built-in functions only."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restframe.functions.text import ColumnOrName, as_column
from restframe.llm.bpe import SPLIT_PATTERN
from restframe.llm.columns import let
from restframe.operators.skew import (
    with_running_aggregates,
    skew_join,
    range_partition_groups,
    sum_before,
)
from restframe.storage import stage

# A turn is START, its role, MESSAGE, its text and END.
START = "<|start|>"
MESSAGE = "<|message|>"
END = "<|end|>"

# What a text must not say literally: this template's marks and the special tokens of common tokenizers.
CONTROL_STRINGS = (
    START,
    MESSAGE,
    END,
    "<|endoftext|>",
    "<s>",
    "</s>",
    "<unk>",
    "[INST]",
    "[/INST]",
)

# A longer conversation is cut into sections of so many turns, which tasks lay out independently.
SECTION_TURNS = 256

_MARKERS_PER_TURN = 3
_CONTROL_PATTERN_PARTS = [
    (re.escape(control[0]), re.escape(control[1:])) for control in CONTROL_STRINGS
]


def count_words(text: Column) -> Column:
    """Count the words, numbers and runs of punctuation of a text: a cheap measure of its tokens."""
    return F.regexp_count(text, F.lit(SPLIT_PATTERN))


@dataclass(frozen=True)
class TokenBudget:
    """The ``tokens`` of a window, and how many earlier turns and tokens it may repeat as history.

    For the exact counts of a vocabulary, pass ``lambda text: count_ids(encoding.encode(text))`` as ``count``.
    With ``by_word``, it is applied once to each distinct match of ``SPLIT_PATTERN`` in the table and summed per
    turn. For such a vocabulary that gives the same counts, without merging a word again wherever it occurs.
    """

    tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 384
    count: Callable[[Column], Column] = count_words
    by_word: bool = False

    def __post_init__(self) -> None:
        if not 0 <= self.history_turns < SECTION_TURNS:
            raise ValueError(f"history_turns must lie from 0 to {SECTION_TURNS - 1}")


def escape(text: ColumnOrName) -> Column:
    """Break every control string by a backslash after its first character, and add one to those it has."""
    pattern = "|".join(
        rf"{head}(?=\\*+{rest})" for head, rest in _CONTROL_PATTERN_PARTS
    )
    return F.regexp_replace(text, pattern, r"$0\\")


def unescape(text: ColumnOrName) -> Column:
    """Undo ``escape``."""
    places = "|".join(
        rf"(?<={head}\\)(?=\\*+{rest})" for head, rest in _CONTROL_PATTERN_PARTS
    )
    return F.regexp_replace(text, rf"\\(?:{places})", "")


def format_conversations(
    turns: DataFrame, budget: TokenBudget = TokenBudget()
) -> DataFrame:
    """Lay out rows of ``conv_id``, ``turn``, ``role`` and ``text`` as windows of whole turns.

    Every window keeps the system turn that opens its conversation, repeats the history that the budget
    allows, and then takes new turns while they fit. The result has a row per window:

    - ``conv_id``, ``window``: a rising number, which has gaps in a conversation of several sections;
    - ``text``, ``n_tokens``, and ``n_repeated``: how many of its first turns an earlier window has too;
    - ``loss_spans``: ``start`` and ``end``, in code points, of each assistant text that is new here.

    No turn is cut or dropped: one that cannot fit gets a window of its own, marked ``over_budget``. A
    null role or text is empty, and a null turn comes first. Ties go by role, then text, and repeated rows
    are repeated turns. Null ids make one conversation, and other columns are ignored.
    """
    filled = turns.select(
        "conv_id",
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    in_order = F.sort_array(
        F.collect_list(
            F.struct("position", "turn", "role", "text", "carried", "tokens")
        )
    )
    counted = _with_token_counts(filled, budget)
    sections = (
        _split_into_sections(counted, budget.history_turns)
        .groupBy("conv_id", "section")
        .agg(in_order.alias("turns"))
    )

    def render(turn: Column) -> Column:
        role = escape(turn["role"])
        text = escape(turn["text"])
        return F.struct(
            F.concat(F.lit(START), role, F.lit(MESSAGE)).alias("head"),
            text.alias("body"),
            (turn["tokens"] + _MARKERS_PER_TURN).alias("tokens"),
            (turn["role"] == "assistant").alias("is_target"),
        )

    opening = F.col("turns")[0]
    rendered = sections.select(
        "conv_id",
        "section",
        ((opening["position"] == 0) & (opening["role"] == "system"))
        .cast("int")
        .alias("n_system"),
        F.size(F.filter("turns", lambda turn: turn["carried"])).alias("n_carried"),
        F.transform("turns", render).alias("turns"),
    )
    spans = let(
        _prefix_sums(F.col("turns.tokens")),
        lambda before: _compute_window_spans(before, budget),
    )
    return _render_windows(
        rendered.select("*", F.posexplode(spans).alias("number", "span")), budget
    )


def parse_turns(text: ColumnOrName) -> Column:
    """Parse a window's text back into its turns, each a ``role`` and a ``text``."""

    def parse(turn: Column) -> Column:
        parts = F.split(F.substr(turn, F.lit(len(START) + 1)), re.escape(MESSAGE), 2)
        return F.struct(
            unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    return F.transform(F.array_remove(F.split(text, re.escape(END)), ""), parse)


def extract_targets(text: ColumnOrName, spans: ColumnOrName) -> Column:
    """Return the texts under a window's loss mask, unescaped."""
    return F.transform(
        spans,
        lambda span: unescape(
            F.substr(as_column(text), span["start"] + 1, span["end"] - span["start"])
        ),
    )


def _with_token_counts(turns: DataFrame, budget: TokenBudget) -> DataFrame:
    """Add the ``tokens`` of each turn's escaped role and text."""
    role, text = escape("role"), escape("text")
    if not budget.by_word:
        return turns.withColumn("tokens", budget.count(role) + budget.count(text))
    keyed = turns.withColumn(
        "digest", F.unhex(F.sha2(F.concat(role, F.lit(MESSAGE), text), 256))
    )
    words = F.concat(
        *(F.regexp_extract_all(part, F.lit(SPLIT_PATTERN), 0) for part in (role, text))
    )
    uses = keyed.select("digest", F.posexplode(words).alias("place", "word"))
    distinct = (
        uses.select("word")
        .distinct()
        .repartition(turns.sparkSession.sparkContext.defaultParallelism)
    )
    counts = stage(distinct.withColumn("tokens", budget.count(F.col("word"))))
    # Equal turns have one digest, and each of them has one first word.
    per_copy = F.expr("sum(tokens) DIV count_if(place = 0)").alias("tokens")
    totals = stage(skew_join(uses, counts, "word").groupBy("digest").agg(per_copy))
    return (
        skew_join(keyed, totals, "digest", "left").drop("digest").fillna({"tokens": 0})
    )


def _split_into_sections(turns: DataFrame, history_turns: int) -> DataFrame:
    """Add ``section`` and ``position``, and give later sections ``carried`` copies of the turns they repeat.

    Only the turns of long conversations are numbered, in slices; the others are shuffled just once.
    """
    sizes = stage(
        turns.groupBy("conv_id").count().where(F.col("count") > SECTION_TURNS)
    )
    whole = {
        "position": F.lit(0).cast("long"),
        "section": F.lit(0).cast("long"),
        "carried": F.lit(False),
    }
    if sizes.isEmpty():
        return turns.withColumns(whole)
    keys = ["conv_id"]
    order = ["turn", "role", "text"]
    sliced = range_partition_groups(
        skew_join(turns, sizes, keys).withColumn("one", F.lit(1)), keys, order
    )
    numbered = with_running_aggregates(
        sliced, keys, order, {"position": sum_before("one")}
    ).fillna({"position": 0})

    position = F.col("position")
    own = F.floor(position / SECTION_TURNS)
    last = F.floor((F.col("count") - 1) / SECTION_TURNS)
    reach = F.when((position == 0) & (F.col("role") == "system"), last).otherwise(
        F.least(F.floor((position + history_turns) / SECTION_TURNS), last)
    )
    copied = numbered.select(
        *turns.columns, position, F.explode(F.sequence(own, reach)).alias("section")
    )
    short = skew_join(turns, sizes, keys, "anti").withColumns(whole)
    return short.unionByName(copied.withColumn("carried", F.col("section") > own))


def _prefix_sums(values: Column) -> Column:
    """Return the sums of the first 0, 1, 2 and so on up to all ``values``."""
    none = F.array(F.lit(0).cast("long"))
    return F.aggregate(
        values,
        none,
        lambda sums, value: F.array_append(sums, F.element_at(sums, -1) + value),
    )


def _compute_window_spans(before: Column, budget: TokenBudget) -> Column:
    """Cut a section into spans that repeat turns from ``history`` and add those from ``first`` to ``end``."""
    n_system = F.col("n_system")
    size = F.size("turns")

    def fits(history: Column, turn: Column) -> Column:
        return (
            before[n_system] + F.get(before, turn + 1) - before[history]
            <= budget.tokens
        )

    def begin(turn: Column) -> Column:
        def is_affordable(history: Column) -> Column:
            return (before[turn] - before[history] <= budget.history_tokens) & fits(
                history, turn
            )

        options = F.filter(
            F.sequence(F.greatest(n_system, turn - budget.history_turns), turn),
            is_affordable,
        )
        return F.struct(
            F.coalesce(F.get(options, 0), turn).alias("history"), turn.alias("first")
        )

    def advance(spans: Column, turn: Column) -> Column:
        is_room = fits(F.element_at(spans, -1)["history"], turn)
        return F.when((turn <= spans[0]["first"]) | is_room, spans).otherwise(
            F.array_append(spans, begin(turn))
        )

    def close(spans: Column) -> Column:
        later = F.slice(spans, 2, size)
        return F.zip_with(
            spans,
            later,
            lambda span, then: span.withField("end", F.coalesce(then["first"], size)),
        )

    opened = F.array(begin(F.greatest(n_system, "n_carried"))).cast(
        "array<struct<history: int, first: int>>"
    )
    return F.aggregate(F.sequence(F.lit(0), size - 1), opened, advance, close)


def _render_windows(spans: DataFrame, budget: TokenBudget) -> DataFrame:
    span, n_system = F.col("span"), F.col("n_system")
    window = F.col("section") * SECTION_TURNS + F.col("number")
    after_system = F.slice("turns", span["history"] + 1, span["end"] - span["history"])
    shown = F.concat(F.slice("turns", 1, n_system), after_system)
    n_repeated = F.when(window == 0, 0).otherwise(
        n_system + span["first"] - span["history"]
    )
    windows = spans.select(
        "conv_id",
        window.alias("window"),
        shown.alias("turns"),
        n_repeated.alias("n_repeated"),
    )

    def loss_spans(starts: Column) -> Column:
        def target(turn: Column, place: Column) -> Column:
            start = starts[place] + F.length(turn["head"])
            end = starts[place + 1] - len(END)
            is_new = place >= F.col("n_repeated")
            return F.when(
                turn["is_target"] & is_new,
                F.struct(start.alias("start"), end.alias("end")),
            )

        return F.array_compact(F.transform("turns", target))

    written = F.transform(
        "turns", lambda turn: F.concat(turn["head"], turn["body"], F.lit(END))
    )
    n_tokens = F.element_at(_prefix_sums(F.col("turns.tokens")), -1)
    return windows.select(
        "conv_id",
        "window",
        F.array_join(written, "").alias("text"),
        n_tokens.alias("n_tokens"),
        "n_repeated",
        let(
            _prefix_sums(F.transform(written, lambda text: F.length(text))), loss_spans
        ).alias("loss_spans"),
        (n_tokens > budget.tokens).alias("over_budget"),
    )
