"""Round-trip tests for chat formatting. All turns are synthetic, and many deliberately contain template delimiters."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import with_conflicting_columns
from tests.support import to_multiset
from varve.llm.chat import (
    ChatTemplate,
    Turn,
    format_conversations,
    compute_conversation_digests,
)
from varve.sources.literal import create_literal_df

FRAGMENTS = [
    "\\",
    "### ",
    "#",
    " ",
    "</turn>",
    "</",
    "\n",
    ": ",
    "Assistant",
    "user",
    "User",
    "😀",
]
FRAGMENTS += ["<|go|>", "<|stop|>"]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)


def make_conversations(spark, rows):
    return create_literal_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )


def reference_digests(conv_id, *turns) -> tuple:
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    turns_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, assistant_text)
    )
    return conv_id, len(turns), turns_digest, len(assistant_text), loss_digest


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|go|>", "<|stop|>")]
)
@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.builds(Turn, st.just("assistant") | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT),
        max_size=4,
    )
)
def test_arbitrary_turns_round_trip(template, turns):
    text, spans = template.render(turns)
    assert template.parse(text) == turns
    loss_texts = [template.unescape(text[start:end]) for start, end in spans]
    assert loss_texts == [turn.text for turn in turns if turn.role == "assistant"]


@pytest.mark.parametrize(
    ("text", "written"),
    [
        (r"C:\dir #1 <b>", r"C:\dir #1 <b>"),
        (r"\d ### Assistant: yes", r"\d \### Assistant: yes"),
        (r"\### Assistant: </turn> ok", r"\\\### Assistant: \</turn> ok"),
        ("ends in \\", "ends in \\\\"),
    ],
)
def test_render_applies_minimal_escaping(text, written):
    assert ChatTemplate().render([Turn("user", text)]) == (
        f"### User: {written}</turn>\n",
        [],
    )


@pytest.mark.parametrize(
    "text",
    [
        "stray",
        "### User: open",
        "### User: a ### Tool: b</turn>\n",
        "### User: a</turn>",
    ],
)
def test_parse_rejects_malformed_text(text):
    assert ChatTemplate().parse(text) is None


def test_edge_case_rows_have_deterministic_order_and_content(spark):
    long_text = "😀### " * 200_000
    rows = [
        (1, 1, "assistant", long_text),
        (1, 0, "user", None),
        (1, None, "user", "last"),
        (1, -1, None, ""),
    ]
    rows += [
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        *[(2, 0, "assistant", "c")] * 2,
        (None, 0, "x y", "z"),
    ]
    digests_df = compute_conversation_digests(
        format_conversations(with_conflicting_columns(make_conversations(spark, rows)))
    ).drop("formatted_chars")
    assert to_multiset(digests_df) == to_multiset(
        [
            reference_digests(
                1, ("", ""), ("user", ""), ("assistant", long_text), ("user", "last")
            ),
            reference_digests(
                2, ("assistant", "c"), ("assistant", "c"), ("user", "a"), ("user", "b")
            ),
            reference_digests(None, ("x y", "z")),
        ]
    )


def test_long_conversation_is_split_into_parts_without_loss(spark):
    turns = [Turn(("user", "assistant")[i % 2], f"turn {i}") for i in range(2000)]
    rows = [(1, i, *turn) for i, turn in enumerate(turns)] + [
        (1, None, "user", "again")
    ] * 150
    formatted_df = format_conversations(make_conversations(spark, rows), max_turns=100)
    parts = [
        row.text
        for row in formatted_df.orderBy(
            formatted_df.block.asc_nulls_last(), "part"
        ).collect()
    ]
    all_turns = [*turns, *[Turn("user", "again")] * 150]
    assert len(parts) == 22 and "".join(parts) == ChatTemplate().render(all_turns)[0]
    assert compute_conversation_digests(formatted_df).first() == (
        *reference_digests(1, *all_turns),
        len("".join(parts)),
    )


def test_empty_input_returns_no_conversations(spark):
    assert (
        compute_conversation_digests(
            format_conversations(make_conversations(spark, []))
        ).collect()
        == []
    )
