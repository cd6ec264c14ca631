"""Chat formatting: validate turn order with a finite-state machine over roles, and render turns as segments.

Conversations are rows of ``conv_id``, ``turn``, ``role`` and ``text``. The state is the previous turn's role,
so Spark can derive the state before every turn from the narrow columns alone, for conversations of any
length, and check all transitions in parallel. The text of valid turns is not shuffled.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from urllib.parse import unquote_plus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubstats.llm.documents import sanitise_text
from clubstats.llm.sieve import mark_bloom_matches
from clubstats.operators.ordering import with_previous_row, with_row_number
from clubstats.operators.relational import filter_not_null, lookup_join
from clubstats.sources.storage import stage

ESCAPE = "\\"
# Prefix for the URL-encoded name of a role that the template doesn't define.
UNKNOWN_ROLE = "?"
MAX_TURNS_PER_RECORD = 1024


@dataclass(frozen=True)
class Role:
    """A state of the state machine: its header ``label``, the roles allowed ``next``, and its flags.

    ``opens`` and ``closes`` mark the roles that may begin and end a conversation. ``trained`` marks the roles
    whose text contributes to the training loss.
    """

    label: str
    next: tuple[str, ...]
    opens: bool = False
    closes: bool = False
    trained: bool = False


def _default_roles() -> dict[str, Role]:
    return {
        "system": Role("System", next=("user",), opens=True),
        "user": Role("User", next=("assistant",), opens=True),
        "assistant": Role(
            "Assistant", next=("user", "tool"), closes=True, trained=True
        ),
        "tool": Role("Tool", next=("assistant", "tool")),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """The format of a turn: ``before_label``, the role's label, ``after_label``, the escaped text and ``footer``.

    ``before_label`` and ``footer`` are the control strings. Escaping inserts a backslash after the first
    character of each occurrence in a text and doubles existing backslashes, so no text can inject a turn.
    """

    roles: Mapping[str, Role] = field(default_factory=_default_roles)
    before_label: str = "### "
    after_label: str = ": "
    footer: str = "</turn>\n"
    train_on_footer: bool = False

    def __post_init__(self):
        if (
            any(len(control) < 2 or ESCAPE in control for control in self._controls)
            or not self.after_label
        ):
            raise ValueError(
                "control strings need two characters and no backslash, and labels need an end"
            )
        if any(
            self.footer.startswith(self.footer[i:])
            for i in range(1, len(self.footer.rstrip()))
        ):
            raise ValueError(
                "a footer that overlaps itself can't be told from the end of a text"
            )

    def escape(self, text: Column) -> Column:
        control_pattern = "|".join(map(re.escape, self._controls))
        return F.regexp_replace(
            text,
            f"{re.escape(ESCAPE)}|(?={control_pattern}).",
            f"$0{re.escape(ESCAPE)}",
        )

    def unescape(self, text: str) -> str:
        return re.sub(f"(?s){re.escape(ESCAPE)}(.)", r"\1", text)

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the role and text of each turn. Raises ``ValueError`` if the input doesn't match this template."""
        label_to_role = {role.label: name for name, role in self.roles.items()}
        *turns, remainder = formatted.split(self.footer)
        if remainder or not all(
            turn.startswith(self.before_label) and self.after_label in turn
            for turn in turns
        ):
            raise ValueError("the text was not formatted with this template")
        for turn in turns:
            label, _, text = turn.removeprefix(self.before_label).partition(
                self.after_label
            )
            yield label_to_role.get(
                label, unquote_plus(label.removeprefix(UNKNOWN_ROLE))
            ), self.unescape(text)

    @property
    def _controls(self) -> tuple[str, str]:
        return self.before_label.strip(), self.footer.strip()

    def roles_that(self, flag: str) -> list[str]:
        return [name for name, role in self.roles.items() if getattr(role, flag)]


def turn_order() -> list[Column]:
    """Return the sort order of formatted turns: by turn number with nulls last, then by role and text."""
    return [F.asc_nulls_last("turn"), F.asc("role"), F.asc("segments")]


def format_turns(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return each turn's ``conv_id``, ``turn``, ``role``, ``problem``, and ``segments`` of ``text`` and ``loss``.

    ``problem`` is null for a valid transition, otherwise ``unnumbered``, ``repeated_turn``, ``unknown_role`` or
    ``out_of_order``. Invalid turns, including duplicate rows, are still formatted, and the state machine continues
    from their role. A null role or text is treated as empty, and all rows with a null ``conv_id`` form one
    conversation. Empty input gives empty output.
    """
    sanitised = turns.select(
        "conv_id",
        "turn",
        sanitise_text("role").alias("role"),
        sanitise_text().alias("text"),
    )
    turn_key = ["conv_id", "turn", "role"]
    turn_counts = (
        sanitised.groupBy(*turn_key)
        .count()
        .withColumn("unnumbered", F.col("turn").isNull())
    )
    transitions = with_previous_row(
        turn_counts, "state", [], ["conv_id"], ["unnumbered", "turn", "role"]
    )
    invalid_turns = stage(
        filter_not_null(
            transitions.select(
                *turn_key, _detect_turn_problem(template).alias("problem")
            ),
            "problem",
        )
    )

    bloom_marked = mark_bloom_matches(sanitised, invalid_turns, turn_key)
    known_valid = bloom_marked.filter(~F.col("maybe")).withColumn(
        "problem", F.lit(None)
    )
    validated = lookup_join(
        bloom_marked.filter("maybe"), invalid_turns, turn_key
    ).unionByName(known_valid)
    return validated.select(
        *turn_key, "problem", _build_segments(template).alias("segments")
    )


def validate_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Aggregate :func:`format_turns` output per conversation: ``n_turns``, ``problems``, ``valid`` and ``complete``.

    Rows with a null ``conv_id`` form one conversation. Null turn numbers sort last, and ties are broken by role.
    Empty input gives empty output.
    """
    last_role = F.max(F.struct(F.col("turn").isNull(), "turn", "role"))["role"]
    return formatted.groupBy("conv_id").agg(
        F.count("*").alias("n_turns"),
        F.sort_array(F.collect_set("problem")).alias("problems"),
        (F.count("problem") == 0).alias("valid"),
        last_role.isin(template.roles_that("closes")).alias("complete"),
    )


def build_training_records(
    formatted: DataFrame, max_turns: int = MAX_TURNS_PER_RECORD
) -> DataFrame:
    """Concatenate :func:`format_turns` output into records of ``conv_id``, ``part``, ``text`` and ``segments``.

    A conversation longer than ``max_turns`` continues in parts 1, 2 and so on. Null and tied turn numbers follow
    :func:`turn_order`, and duplicate turns are preserved. Rows with a null ``conv_id`` form one conversation.
    Empty input gives empty output.
    """
    # The physical row id only breaks ties between identical rows, so it can't change the result.
    with_row_id = formatted.withColumn("physical", F.monotonically_increasing_id())
    numbered = with_row_number(
        with_row_id, "place", ["conv_id"], [*turn_order(), "physical"]
    )
    segments = F.flatten(
        F.sort_array(F.collect_list(F.struct("place", "segments")))["segments"]
    )
    part = F.expr(f"(place - 1) div {max_turns} AS part")
    records = numbered.groupBy("conv_id", part).agg(segments.alias("segments"))
    return records.select(
        "conv_id", "part", F.array_join("segments.text", "").alias("text"), "segments"
    )


def _detect_turn_problem(template: ChatTemplate) -> Column:
    role, state = F.col("role"), F.col("state")
    is_allowed = F.when(state.isNull(), role.isin(template.roles_that("opens")))
    for name, previous_role in template.roles.items():
        is_allowed = is_allowed.when(
            state["role"] == name, role.isin(*previous_role.next)
        )
    return (
        F.when(F.col("unnumbered"), "unnumbered")
        .when((F.col("count") > 1) | (state["turn"] == F.col("turn")), "repeated_turn")
        .when(~role.isin(*template.roles), "unknown_role")
        .when(~is_allowed, "out_of_order")
    )


def _build_segments(template: ChatTemplate) -> Column:
    role = F.col("role")
    labels = F.create_map(
        *(
            F.lit(text)
            for name, role_spec in template.roles.items()
            for text in (name, role_spec.label)
        )
    )
    label = F.coalesce(labels[role], F.concat(F.lit(UNKNOWN_ROLE), F.url_encode(role)))
    is_trained = role.isin(template.roles_that("trained"))
    segments = [
        (
            F.concat(F.lit(template.before_label), label, F.lit(template.after_label)),
            F.lit(False),
        ),
        (template.escape(F.col("text")), is_trained),
        (F.lit(template.footer), is_trained & template.train_on_footer),
    ]
    return F.array(
        *(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in segments)
    )
