"""Chat formatting with round-trip validation by a deterministic parser.

Implemented entirely with DataFrame operations. Each turn is rendered, parsed back and compared with
its source. A mismatch means the content conflicts with the template, so stricter escaping is
applied until the two match. Safe text is left unchanged, and no content can inject a turn.

    conversation = turn*
    turn         = opening content closing | "[ROLE]" content "[SAYS]" content "[/ROLE]"
    content      = any text without a control string

A control string is escaped by inserting a backslash after its first character. The parser removes
one backslash at that position, so text that already looks escaped gets an additional one.
"""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    instr,
    lit,
    lower,
    monotonically_increasing_id,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from sunledger.llm.expressions import let
from sunledger.operators.ordering import with_row_number
from sunledger.sources.folders import materialize


def _default_role_delimiters() -> dict[str, tuple[str, str]]:
    return {
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("<s>", "</s>"),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings that delimit each role's turns, with a fallback for unknown roles."""

    frames: Mapping[str, tuple[str, str]] = field(
        default_factory=_default_role_delimiters
    )
    other_role: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    trained_role: str = "assistant"

    def render(self, role: Column, text: Column) -> Column:
        """Render one turn with the minimal escaping needed to round-trip through the parser."""

        def try_render(escape: Callable[[Column], Column]) -> Column:
            expected = array(struct(role.alias("role"), text.alias("text")))
            rendered = self._frame(role, escape(role), escape(text))
            return let(rendered, lambda turn: when(self.parse(turn) == expected, turn))

        def make_escaper(backslash_pattern: str) -> Callable[[Column], Column]:
            pattern = self._escape_point(backslash_pattern)
            return lambda content: regexp_replace(content, pattern, r"$0\\")

        return coalesce(
            try_render(lambda content: content),
            try_render(make_escaper("")),
            try_render(make_escaper(r"\\*+")),
            raise_error(
                "the template's control strings overlap, so a turn cannot be escaped"
            ),
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into ``role, text`` structs, stopping at the first syntax error."""

        def parse_turn(turn: Column) -> Column:
            return let(
                self._content(turn),
                lambda span: struct(
                    span.role.alias("role"),
                    self.read_span(turn, span.start, span.length).alias("text"),
                ),
            )

        return transform(self._split(formatted), parse_turn)

    def loss_spans(self, formatted: Column) -> Column:
        """Return the trained role's content spans as ``start`` and ``length`` in code points."""

        def accumulate(acc: Column, turn: Column) -> Column:
            def append_if_trained(span: Column) -> Column:
                absolute_span = struct(
                    (acc.end + span.start).alias("start"), span.length.alias("length")
                )
                is_trained = span.role == self.trained_role
                return when(
                    is_trained, array_append(acc.spans, absolute_span)
                ).otherwise(acc.spans)

            spans = let(self._content(turn), append_if_trained)
            return struct((acc.end + F.length(turn)).alias("end"), spans.alias("spans"))

        initial = struct(lit(0), array()).cast(
            "struct<end int, spans array<struct<start int, length int>>>"
        )
        return aggregate(
            self._split(formatted), initial, accumulate, lambda acc: acc.spans
        )

    def read_span(self, formatted: Column, start: Column, length: Column) -> Column:
        """Extract and unescape the content of the given span."""
        return self._unescape(substring(formatted, start + 1, length))

    @property
    def _controls(self) -> list[str]:
        role_delimiters = (
            delimiter for pair in self.frames.values() for delimiter in pair
        )
        return sorted({*role_delimiters, *self.other_role})

    def _escape_point(self, backslash_pattern: str) -> str:
        """Build a regex for a control string's first character with the given escaping after it."""
        alternatives = (
            f"{re.escape(first_char)}(?={backslash_pattern}(?:{_build_alternation_regex(delimiter[1:] for delimiter in delimiters)}))"
            for first_char, delimiters in groupby(
                self._controls, key=lambda delimiter: delimiter[0]
            )
        )
        return f"({'|'.join(alternatives)})"

    def _unescape(self, content: Column) -> Column:
        unescaped = regexp_replace(content, self._escape_point(r"\\++") + r"\\", "$1")
        return when(content.contains("\\"), unescaped).otherwise(content)

    def _frame(self, role: Column, escaped_role: Column, content: Column) -> Column:
        opening, separator, closing = map(lit, self.other_role)
        known_role_cases = (
            when(role == known_role, concat(lit(prefix), content, lit(suffix)))
            for known_role, (prefix, suffix) in self.frames.items()
        )
        return coalesce(
            *known_role_cases,
            concat(opening, escaped_role, separator, content, closing),
        )

    def _split(self, formatted: Column) -> Column:
        """Split into rendered turns. The regex never backtracks and stops at the first error."""
        first_chars = re.escape(
            "".join({delimiter[0]: None for delimiter in self._controls})
        )
        content_pattern = f"(?:[^{first_chars}]++|(?!{_build_alternation_regex(self._controls)})[{first_chars}])*+"
        turn_formats = (*self.frames.values(), self.other_role)
        turn_pattern = "|".join(
            content_pattern.join(map(re.escape, delimiters))
            for delimiters in turn_formats
        )
        return regexp_extract_all(formatted, lit(rf"\G(?:{turn_pattern})"), 0)

    def _content(self, turn: Column) -> Column:
        """Return a rendered turn's ``role`` and the ``start`` and ``length`` of its content."""

        def build_span(role: Column, start: Column, closing: str) -> Column:
            length = F.length(turn) - start - len(closing)
            return struct(
                role.alias("role"), start.alias("start"), length.alias("length")
            )

        known_role_cases = (
            when(
                turn.startswith(prefix), build_span(lit(role), lit(len(prefix)), suffix)
            )
            for role, (prefix, suffix) in self.frames.items()
        )
        opening, separator, closing = self.other_role
        role_end = instr(turn, separator) - 1
        role_name = self.read_span(turn, lit(len(opening)), role_end - len(opening))
        return coalesce(
            *known_role_cases, build_span(role_name, role_end + len(separator), closing)
        )


def _build_alternation_regex(literals) -> str:
    return "|".join(map(re.escape, literals))


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), turns_per_part: int = 128
) -> DataFrame:
    """Format ``conv_id, turn, role, text`` rows into ``conv_id, part, formatted, loss_spans``.

    Conversations are split into parts of about ``turns_per_part`` turns, so no conversation has to
    fit in a single task. Concatenating them in ``part`` order gives the full text. ``loss_spans``
    is the loss mask, derived from the formatted text.

    A null text or role is treated as empty, and texts are never truncated. Null turn numbers sort
    last, ties are broken by role and text, and duplicate rows are kept. Rows with a null
    ``conv_id`` form one conversation. Empty input returns no rows, and extra columns are ignored.
    """
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    turn_number = coalesce(col("turn").cast("long"), lit(2**63 - 1))
    normalized_turns = turns.select(
        "conv_id", turn_number.alias("turn"), role.alias("role"), text.alias("text")
    )
    rendered = template.render(col("role"), col("text"))

    def compare_turns(left: Column, right: Column) -> Column:
        left_parsed = template.parse(left.rendered)
        right_parsed = template.parse(right.rendered)
        by_content = (
            when(left.rendered == right.rendered, 0)
            .when(left_parsed < right_parsed, -1)
            .otherwise(1)
        )
        by_number = when(left.turn < right.turn, -1).when(left.turn > right.turn, 1)
        return by_number.otherwise(by_content)

    sorted_turns = array_sort(collect_list(struct("turn", "rendered")), compare_turns)
    return (
        _assign_parts(normalized_turns, turns_per_part)
        .withColumn("rendered", rendered)
        .groupBy("conv_id", "part")
        .agg(concat_ws("", sorted_turns.rendered).alias("formatted"))
        .withColumn("loss_spans", template.loss_spans(col("formatted")))
    )


def _assign_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add a ``part`` struct of turn-number bucket (``stretch``) and sub-bucket (``piece``).

    Duplicate or null turn numbers can make a bucket arbitrarily large. Only oversized buckets are
    ranked, using a distributed sort, and split into sub-buckets.
    """
    bucket = expr(f"turn div {turns_per_part}").alias("stretch")
    turns = turns.withColumns({"place": struct("conv_id", bucket), "position": lit(1)})
    skewed_buckets = materialize(
        turns.groupBy("place").count().filter(col("count") > 2 * turns_per_part)
    )
    if not skewed_buckets.isEmpty():
        skewed_turns, other_turns = (
            turns.join(skewed_buckets, "place", how)
            for how in ("left_semi", "left_anti")
        )
        turns_with_id = materialize(
            skewed_turns.withColumn("copy_no", monotonically_increasing_id())
        )
        order_cols = ["turn", "role", "text", "copy_no"]
        ranked_turns = with_row_number(
            turns_with_id.drop("position"), "position", ["place"], order_cols
        )
        turns = other_turns.unionByName(ranked_turns.drop("copy_no"))
    sub_bucket = expr(f"(position - 1) div {turns_per_part}").alias("piece")
    return turns.withColumn("part", struct(bucket, sub_bucket))


def compute_round_trip_digests(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation digests of the turns and loss text parsed from formatted parts.

    Parts are parsed, and single-part conversations hashed, before the final aggregation. SHA-256
    needs its whole input at once, so that aggregation collects the text of multi-part ones.
    """
    formatted = col("formatted")
    multi_part_keys = (
        parts.select("conv_id", "part")
        .withColumn("n_parts", count("*").over(Window.partitionBy("conv_id")))
        .filter(col("n_parts") > 1)
    )
    is_single_part = col("conv_id").isNotNull() & col("n_parts").isNull()

    def build_transcript(turns: Column) -> Column:
        lines = transform(
            turns, lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
        )
        return concat_ws("", lines)

    def digest_or_text(text: Column, name: str) -> list[Column]:
        digest = when(is_single_part, unhex(sha2(text, 256)))
        return [digest.alias(f"{name}_digest"), when(~is_single_part, text).alias(name)]

    def aggregate_sha256(name: str) -> Column:
        full_text = concat_ws("", sort_array(collect_list(struct("part", name)))[name])
        return coalesce(lower(F.hex(F.max(f"{name}_digest"))), sha2(full_text, 256))

    loss_texts = transform(
        "loss_spans",
        lambda span: template.read_span(formatted, span.start, span.length),
    )
    return (
        parts.join(multi_part_keys, ["conv_id", "part"], "left")
        .withColumn("turns", template.parse(formatted))
        .withColumn("loss_text", concat_ws("", loss_texts))
        .select(
            "conv_id",
            "part",
            size("turns").alias("n_turns"),
            *digest_or_text(build_transcript(col("turns")), "transcript"),
            *digest_or_text(col("loss_text"), "trained"),
            F.length("loss_text").alias("loss_chars"),
            F.length(formatted).alias("n_chars"),
        )
        .groupBy("conv_id")
        .agg(
            F.sum("n_turns").alias("n_turns"),
            aggregate_sha256("transcript").alias("turns_sha256"),
            F.sum("loss_chars").alias("loss_chars"),
            aggregate_sha256("trained").alias("loss_sha256"),
            F.sum("n_chars").alias("formatted_chars"),
        )
    )
