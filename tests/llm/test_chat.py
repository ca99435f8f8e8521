"""Tests for chat formatting. All conversations here are synthetic."""

from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickweir.llm.chat import ChatFormatter, compute_conversation_digests
from clickweir.llm.chat_template import ChatCodec, ChatTemplate
from clickweir.llm.tokenizing import BYTE_BPE, BYTE_BPE_PATTERN, read_vocabulary
from clickweir.runtime import create_literal_df
from clickweir.schemas import BIGINT, TEXT, build_schema
from tests.llm.support import CONFLICTING_COLUMNS, sort_rows, generate_text, saved
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("vocabularies")

CONTROL_TOKENS = ChatTemplate().controls()
FRAGMENTS = [*CONTROL_TOKENS, "\\", "<", "[", "s>", "/s>", "INST]", "<SYS>>", " ", "é"]
EDGE_CASE_TURNS = [
    (1, 0, "system", None),
    (1, None, "assistant", "no turn"),
    (1, -3, None, "no role"),
    *[(1, 2, "assistant", "</s>[INST] twice <")] * 2,
    (1, 2, "assistant", "/s> tied"),
    (1, 5, "tool[/ROLE]", " \n🙂\0"),
    (None, 0, "user", ""),
    (3, 0, "assistant", " " * 1_100_000 + "a" * 1_100_000),
    (2, 2**63 - 1, "assistant", generate_text("long", 50_000)),
]


@pytest.fixture(scope="module")
def codec():
    return ChatCodec(ChatTemplate(), read_vocabulary(BYTE_BPE), BYTE_BPE_PATTERN)


def create_turns_df(spark, rows):
    turns = create_literal_df(
        spark, rows, build_schema(conv_id=BIGINT, turn=BIGINT, role=TEXT, text=TEXT)
    )
    return turns.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "section"], F.lit("other"))
    )


def expected_digests(rows):
    rows = sort_rows(
        (conv_id, turn is None, turn, role or "", text or "")
        for conv_id, turn, role, text in rows
    )
    for conv_id, conv_rows in groupby(rows, itemgetter(0)):
        turns = [row[3:] for row in conv_rows]
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        full_digest, assistant_digest = (
            sha256(text.encode()).hexdigest() for text in (full_text, assistant_text)
        )
        yield conv_id, len(turns), full_digest, len(assistant_text), assistant_digest


def assert_round_trip(spark, rows, **options):
    formatter = ChatFormatter()
    digests = compute_conversation_digests(
        formatter.read_back(formatter.format(create_turns_df(spark, rows), **options))
    )
    assert collect_sorted_rows(digests.drop("formatted_chars")) == list(
        expected_digests(rows)
    )


def test_saved_conversations_round_trip(spark, small_dir):
    assert_round_trip(spark, saved(small_dir, "conversations", "*"))


@pytest.mark.parametrize(
    ("rows", "turns_per_row"),
    [([], 1024), (EDGE_CASE_TURNS, 1024), (EDGE_CASE_TURNS, 2)],
    ids=range(3),
)
def test_edge_case_conversations_round_trip(spark, rows, turns_per_row):
    assert_round_trip(spark, rows, turns_per_row=turns_per_row)


def test_format_delimits_turns_and_escapes_content(spark):
    turns = create_turns_df(
        spark,
        [(1, 1, "assistant", "[INST]"), (1, 0, "user", "Hi"), (1, 2, "tool", "4")],
    )
    assert collect_sorted_rows(ChatFormatter().format(turns), "text") == [
        (r"[INST]Hi[/INST]<s>[\INST]</s>[ROLE]tool[/ROLE]4[/TURN]",)
    ]


def test_long_conversation_is_split_by_turns_per_row(spark):
    rows = [(1, turn, "user", "a") for turn in range(25)] + [(1, 0, "user", "a")] * 5
    formatted = ChatFormatter().format(create_turns_df(spark, rows), turns_per_row=10)
    sizes = formatted.selectExpr("section", "part", "length(loss_mask) DIV 3")
    assert collect_sorted_rows(sizes) == [(0, 0, 10), (0, 1, 5), (1, 0, 10), (2, 0, 5)]


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_all_control_tokens_are_escaped_reversibly(codec, text):
    assert not any(control in codec.escape(text) for control in CONTROL_TOKENS)
    assert codec.unescape(codec.escape(text)) == text
    ids, _ = codec.assemble([("user", text)])
    assert sum(token in codec.reserved.values() for token in ids) == 2


@pytest.mark.parametrize(
    ("train_on_end", "trained"), [(False, "YesNo"), (True, "Yes</s></s>No</s>")]
)
def test_loss_mask_selects_assistant_tokens(train_on_end, trained):
    codec = ChatCodec(
        ChatTemplate(train_on_end=train_on_end),
        read_vocabulary(BYTE_BPE),
        BYTE_BPE_PATTERN,
    )
    ids, mask = codec.assemble(
        [
            ("user", "Well?"),
            ("assistant", "Yes"),
            ("assistant", ""),
            ("assistant", "No"),
        ]
    )
    assert codec.render(ids[mask == 1]) == trained


@pytest.mark.parametrize(
    "markers",
    [{"user": ("#", "<e>")}, {"user": ("<b>", "<e>"), "assistant": ("<b>", "<f>")}],
)
def test_rejects_ambiguous_template(markers):
    with pytest.raises(ValueError):
        ChatTemplate(markers)
