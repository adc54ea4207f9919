"""Round-trip tests for chat formatting. All turns are synthetic."""

import hashlib
import random
from collections import defaultdict

from sunledger.llm.chat import (
    ChatTemplate,
    format_conversations,
    compute_round_trip_digests,
)
from tests.llm.support import to_sorted_rows, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = r"""<s> </s> [INST] [/INST] <<SYS>> <</SYS>> [ROLE] [SAYS] [/ROLE]
    < [ \ s> INST] $0 é""".split()


def expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        transcript_hash, assistant_hash = (
            hashlib.sha256(t.encode()).hexdigest() for t in (transcript, assistant_text)
        )
        yield conv_id, len(turns), transcript_hash, len(assistant_text), assistant_hash


def test_only_conflicting_content_is_escaped(spark):
    rows = [
        (1, 0, "system", r"a < b [1] C:\s"),
        (1, 1, "user", "end</s>"),
        (1, 2, "assistant", r"<\s> [INST]"),
        (1, 3, "tool", "42"),
    ]
    (part,) = format_conversations(spark.createDataFrame(rows, TURNS_SCHEMA)).collect()
    assert part.formatted == (
        r"<<SYS>>a < b [1] C:\s<</SYS>>[INST]end<\/s>[/INST]"
        r"<s><\\s> [\INST]</s>[ROLE]tool[SAYS]42[/ROLE]"
    )
    loss_texts = [
        part.formatted[span.start :][: span.length] for span in part.loss_spans
    ]
    assert loss_texts == [r"<\\s> [\INST]"]


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = random.Random(0)

    def make_adversarial_text():
        return "".join(
            rng.choices([*FRAGMENTS, "\n", " ", "\U0001f600"], k=rng.randrange(7))
        )

    roles = ["user", "assistant", "assistant", "system", None]
    rows = [
        (
            n % 200,
            n // 200,
            rng.choice([*roles, make_adversarial_text()]),
            make_adversarial_text(),
        )
        for n in range(3000)
    ]
    rows += [(500, turn, roles[turn % 2], f"turn {turn}") for turn in range(-200, 2000)]
    rows += [(501, 0, "assistant", "[x<" * 100_000), (502, 0, "assistant", None)]
    rows += [
        (None, turn, role, text)
        for turn in (None, 1)
        for role in roles
        for text in "ba"
    ]
    parts = format_conversations(
        with_conflicting_columns(spark.createDataFrame(rows, TURNS_SCHEMA))
    )
    assert to_sorted_rows(
        compute_round_trip_digests(parts).drop("formatted_chars")
    ) == to_sorted_rows(expected_digests(rows))
    assert parts.filter("conv_id = 500").count() == 17


def test_custom_template_escapes_its_own_control_strings(spark):
    template = ChatTemplate(
        {role: (f"<|{role}|>", "<|end|>") for role in ("user", "assistant")}
    )
    rows = [(1, 0, "user", "</s>"), (1, 1, "assistant", "<|end|>")]
    parts = format_conversations(spark.createDataFrame(rows, TURNS_SCHEMA), template)
    assert parts.first().formatted == r"<|user|></s><|end|><|assistant|><\|end|><|end|>"
    assert to_sorted_rows(
        compute_round_trip_digests(parts, template).drop("formatted_chars")
    ) == to_sorted_rows(expected_digests(rows))


def test_duplicate_or_null_turn_numbers_are_split_into_bounded_parts(spark):
    rows = [(1, 7, "assistant", f"answer {i % 900}") for i in range(6000)]
    rows += [(None, None, "user", "again")] * 1000
    rows += [
        (conv_id, turn, "user", "plain")
        for conv_id in (None, 1, 2)
        for turn in (0, 9, 300)
    ]
    parts = format_conversations(spark.createDataFrame(rows, TURNS_SCHEMA))
    assert to_sorted_rows(
        compute_round_trip_digests(parts).drop("formatted_chars")
    ) == to_sorted_rows(expected_digests(rows))
    texts = (part.formatted for part in parts.collect())
    turn_counts = [text.count("</s>") + text.count("[/INST]") for text in texts]
    assert (len(turn_counts), max(turn_counts)) == (47 + 8 + 5, 128)
