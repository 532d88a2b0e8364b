"""Split conversations into training windows that fit a token budget.

Every turn is *new* in exactly one window. A window starts with the conversation's system turn and a
limited history of earlier turns, and its loss mask covers only the assistant texts that are new in
it. Turns are assigned by prefix sums of their token counts, so there is no sequential packing and
no row ever holds more than one window of a conversation. Only built-in SQL functions are used.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexloom.llm.frames import text_or_empty
from hexloom.operators.lookup import Lookup
from hexloom.operators.ordering import RunningValue, running_sum, with_running_values

# Approximates a tokenizer: a token is up to four letters or digits, or any other non-whitespace character.
_TOKEN_PATTERN = r"[\p{L}\p{N}]{1,4}|\S"

# One token for each of the three markers, plus one for the role.
_TURN_OVERHEAD_TOKENS = 4

_TURN_SORT_KEY = ("unnumbered", "turn", "role", "text_hash")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``turn_start``, its role, ``role_end``, its text and ``turn_end``.

    Inside roles and texts, these markers and the ``reserved`` strings are escaped with an extra
    backslash after their first character. All other text is unchanged.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self):
        first_chars = {control[:1] for control in self._controls}
        if any(
            len(control) < 2 or "\\" in control or first_chars & set(control[1:])
            for control in self._controls
        ):
            raise ValueError(
                "control strings need two characters, no backslash, and openers that occur nowhere else"
            )

    @property
    def _controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)

    @property
    def _opener(self) -> str:
        patterns = (
            rf"{re.escape(control[0])}(?=\\*+{re.escape(control[1:])})"
            for control in self._controls
        )
        return f"({'|'.join(patterns)})"

    def escape(self, text: Column) -> Column:
        """Escape every control string in the text."""
        return F.regexp_replace(text, self._opener, r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Restore text that was escaped with ``escape``."""
        return F.regexp_replace(text, self._opener + r"\\", "$1")

    def header(self, role: Column) -> Column:
        """Render the header that precedes a turn's text."""
        return F.concat(F.lit(self.turn_start), self.escape(role), F.lit(self.role_end))

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted window into an array with the ``role`` and ``text`` of each turn."""

        def parse_turn(turn: Column) -> Column:
            role = F.substring_index(turn, self.role_end, 1)
            text = F.substring_index(
                F.substring_index(turn, self.role_end, -1), self.turn_end, 1
            )
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        turns = F.filter(
            F.split(formatted, re.escape(self.turn_start)), lambda _, index: index > 0
        )
        return F.transform(turns, parse_turn)


def _first_value(column: str) -> RunningValue:
    """Build a running aggregate that returns a column's value from the first turn of each conversation."""
    return RunningValue(
        f"first({column}) OVER ({{window}} ROWS UNBOUNDED PRECEDING)",
        f"min_by({column}, struct({', '.join(_TURN_SORT_KEY)}))",
        "first({summary}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        "coalesce({carried}, {local})",
    )


_PREFIX_VALUES = {
    "turns_so_far": running_sum("1"),
    "tokens_so_far": running_sum("tokens"),
    "chars_so_far": running_sum("chars"),
    "system": _first_value("as_system"),
}


def _render_turns(
    conversations: DataFrame, template: ChatTemplate, tokens: Column
) -> DataFrame:
    role = F.coalesce(F.col("role"), F.lit(""))
    return conversations.select(
        "conv_id",
        # Wrap the id in a struct to get a null-safe join key.
        F.struct("conv_id").alias("conversation"),
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        role.alias("role"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
        F.concat(
            template.header(role),
            template.escape(text_or_empty()),
            F.lit(template.turn_end),
        ).alias("rendered"),
        F.length(template.header(role)).alias("header_chars"),
        (F.greatest(tokens.cast("long"), F.lit(0)) + _TURN_OVERHEAD_TOKENS).alias(
            "tokens"
        ),
    ).selectExpr(
        "*",
        "length(rendered) AS chars",
        "IF(role = 'system', struct(tokens, rendered), struct(0L AS tokens, '' AS rendered)) AS as_system",
    )


def _assign_turns_to_slots(turns: DataFrame, budget: int, history: int) -> DataFrame:
    """Explode each turn into a row for the ``slot`` where it is new and one for each later slot that may repeat it.

    ``room`` is the token budget left after the system turn. Cell c covers ``room`` tokens of the
    conversation starting at ``c * stride``, so cells overlap by the history. A turn is new in slot 2c,
    where c is the first cell that contains its end. If it starts before that cell, it is assigned to
    the odd slot after the previous turn's cell.
    """

    def cell_index_sql(token_offset: str) -> str:
        return f"greatest(({token_offset} - room + stride - 1) DIV stride, 0)"

    assigned_turns = (
        turns.selectExpr(
            "*",
            f"greatest({budget} - system.tokens, 1) AS room",
            "tokens_so_far - system.tokens AS stop",
            "tokens_so_far - system.tokens - tokens AS start",
        )
        .selectExpr("*", f"room - least({history}, room DIV 2) AS stride")
        .selectExpr("*", f"{cell_index_sql('stop')} AS cell")
        .selectExpr(
            "*",
            f"IF(greatest(start, 0) >= cell * stride, 2 * cell, 2 * {cell_index_sql('start')} + 1) AS own",
        )
    )
    return assigned_turns.selectExpr(
        "*",
        "explode(array_distinct(array(own, 2 * cell, 2 * cell + 1, 2 * cell + 2))) AS slot",
    ).selectExpr(
        "conv_id",
        "slot",
        "system",
        """struct(turns_so_far - 1 AS place, start, stop, slot = own AS is_new, role, rendered, header_chars,
            chars_so_far - chars AS chars_before, chars_so_far) AS turn""",
    )


def _assemble_windows(
    turns: DataFrame, template: ChatTemplate, budget: int, history: int
) -> DataFrame:
    slots = (
        _assign_turns_to_slots(turns, budget, history)
        .groupBy("conv_id", "slot", "system")
        .agg(
            F.expr("sort_array(collect_list(turn)) AS offered"),
            F.expr("min(turn.place) FILTER (WHERE turn.is_new) AS first_turn"),
            F.expr("count_if(turn.is_new) AS n_new_turns"),
            F.expr("greatest(min(turn.start) FILTER (WHERE turn.is_new), 0) AS start"),
            F.expr("max(turn.stop) AS stop"),
        )
        .where("n_new_turns > 0")
    )
    # The system turn has a negative start offset, so it is always excluded from `shown` and prepended separately.
    min_start = (
        f"least(start, greatest(start - {history}, stop + system.tokens - {budget}, 0))"
    )
    windows = slots.selectExpr(
        "*", f"filter(offered, turn -> turn.start >= {min_start}) AS shown"
    ).selectExpr(
        "*",
        "length(system.rendered) - get(shown, 0).chars_before AS shift",
        "system.tokens + stop - coalesce(get(shown, 0).start, 0) AS n_tokens",
    )
    return windows.selectExpr(
        "conv_id",
        "first_turn",
        "size(shown) + IF(system.tokens > 0, 1, 0) - n_new_turns AS n_repeated_turns",
        "n_new_turns",
        "n_tokens",
        f"n_tokens > {budget} AS over_budget",
        "concat(system.rendered, concat_ws('', shown.rendered)) AS text",
        f"""transform(filter(shown, turn -> turn.is_new AND turn.role = 'assistant'), turn -> named_struct(
            'start', shift + turn.chars_before + turn.header_chars,
            'end', shift + turn.chars_so_far - {len(template.turn_end)})) AS loss_spans""",
    )


def build_chat_windows(
    conversations: DataFrame,
    budget: int = 2048,
    history: int = 512,
    template: ChatTemplate = ChatTemplate(),
    tokens: Column | None = None,
    turns_per_task: int = 10_000,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per training window.

    Each window has a ``conv_id``, the formatted ``text``, and ``loss_spans`` in code points. Its first
    ``n_repeated_turns`` turns are context: a leading system turn, and whole earlier turns totaling at most
    ``history`` tokens. They are followed by ``n_new_turns`` turns, starting at turn index ``first_turn``.
    ``tokens`` is each text's token count, such as a column computed by a tokenizer; the default is an estimate.

    Turns are never split. A turn that does not fit alongside the system turn gets its own window,
    flagged ``over_budget``. Null roles and texts are treated as empty, and null ids form one conversation.
    Null turn numbers sort last, ties are broken by role and text hash, and duplicate rows count as
    separate turns. Other columns are ignored, and empty input produces no windows.

    Conversations with more than ``turns_per_task`` turns have their prefix sums computed in slices, with
    the same result. If there are none, the turns are shuffled only once and the output stays
    partitioned by ``conv_id`` for downstream operations.
    """
    if not 0 <= history < budget:
        raise ValueError("the history must be smaller than the budget")
    estimated_tokens = F.regexp_count(text_or_empty(), F.lit(_TOKEN_PATTERN))
    turns = _render_turns(
        conversations, template, estimated_tokens if tokens is None else tokens
    )

    def build_without_slicing(df: DataFrame) -> DataFrame:
        window_spec = f"PARTITION BY conv_id ORDER BY {', '.join(_TURN_SORT_KEY)}"
        prefix_exprs = (
            f"{value.local.format(window=window_spec)} AS {name}"
            for name, value in _PREFIX_VALUES.items()
        )
        return _assemble_windows(
            df.selectExpr("*", *prefix_exprs), template, budget, history
        )

    hot_keys = Lookup.of(
        turns.groupBy("conversation")
        .count()
        .where(f"count > {turns_per_task}")
        .drop("count")
    )
    if not hot_keys.size:
        return build_without_slicing(turns)
    skewed_turns = with_running_values(
        hot_keys.join(turns, ["conversation"], "left_semi"),
        ["conversation"],
        _TURN_SORT_KEY,
        **_PREFIX_VALUES,
    )
    unskewed_windows = build_without_slicing(
        hot_keys.join(turns, ["conversation"], "left_anti")
    )
    return unskewed_windows.unionByName(
        _assemble_windows(skewed_turns, template, budget, history)
    )


def parse_windows(
    windows: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add ``new_turns`` and the unescaped ``loss_text``, parsed from the text and loss mask that a trainer receives."""
    loss_texts = F.transform(
        "loss_spans",
        lambda span: F.substring("text", span.start + 1, span.end - span.start),
    )
    return windows.withColumns(
        {
            "new_turns": F.filter(
                template.parse(F.col("text")),
                lambda _, index: index >= F.col("n_repeated_turns"),
            ),
            "loss_text": F.concat_ws(
                "", F.transform(loss_texts, lambda text: template.unescape(text))
            ),
        }
    )
