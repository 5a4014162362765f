"""Tests for chat formatting. All turns and attachments defined here are synthetic."""

import duckdb
import pytest
from hypothesis import given as for_all
from hypothesis import strategies as st

from tests.llm.support import table, thorough_settings
from trainyard.llm import corpus, sql
from trainyard.llm.chat import digest_conversations, format_conversations
from trainyard.llm.chat_parts import PARTS_TYPE, Image, Text, TokenCosts
from trainyard.llm.chat_template import ChatTemplate, ConversationRenderer

COLUMNS = corpus.TABLES["conversations"]
TEMPLATE = ChatTemplate()
ADVERSARIAL_FRAGMENTS = [
    *TEMPLATE.control_strings,
    *"\\[]<>/s\né😀",
    "INST",
    "[\\INST]",
]
adversarial_texts = st.lists(st.sampled_from(ADVERSARIAL_FRAGMENTS)).map("".join)


def compute_duckdb_digests(turns):
    with duckdb.connect() as conn:
        conn.register("conversations", turns.toArrow())
        return sorted(conn.sql(sql.CONVERSATION_DIGESTS).fetchall(), key=str)


def collect_digests(formatted):
    return sorted(
        map(tuple, digest_conversations(formatted).drop("formatted_chars").collect()),
        key=str,
    )


@thorough_settings
@for_all(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "system"]) | adversarial_texts,
            st.lists(adversarial_texts),
        )
    )
)
def test_text_and_roles_cannot_inject_control_strings(turns):
    renderer = ConversationRenderer(TEMPLATE)
    for role, texts in turns:
        renderer.add_turn(role, map(Text, texts))
    assert list(TEMPLATE.read_turns(renderer.text)) == [
        (role, "".join(texts)) for role, texts in turns
    ]
    assert renderer.text.count("</s>") == sum(role == "assistant" for role, _ in turns)
    assert "<image>" not in renderer.text
    loss_texts = [
        TEMPLATE.unescape(renderer.text[span["start"] : span["end"]])
        for span in renderer.loss_spans
    ]
    assert loss_texts == [
        "".join(texts) for role, texts in turns if role == "assistant" and any(texts)
    ]


def test_attachments_render_as_ordered_placeholders_with_token_costs(spark):
    question = [
        {"type": "image", "reference": "cat.png", "width": 56, "height": 29},
        {"type": "text", "text": " and <image> "},
        {"type": "audio", "reference": "meow.wav", "seconds": 1.5},
        None,
        {"type": "spreadsheet", "reference": "cats.csv"},
    ]
    answer = [
        {"type": "document", "reference": "cats.pdf", "pages": 3},
        {"type": None, "text": "!"},
    ]
    rows = [
        (1, 1, "assistant", "See ", answer),
        (1, 0, "user", "Look: ", question),
        (2, 0, "user", None, None),
    ]
    turns = table(spark, f"{COLUMNS}, content {PARTS_TYPE}", rows)
    first, second = sorted(format_conversations(turns, parts="content").collect())

    assert first.formatted == (
        r"[INST]Look: <image> and <\image> <audio><document>[/INST][ANSWER]See <document>!</s>"
    )
    attachments = [
        (part.turn, part.reference, part.tokens) for part in first.attachments
    ]
    assert attachments == [
        (0, "cat.png", 4),
        (0, "meow.wav", 38),
        (0, "cats.csv", 256),
        (1, "cats.pdf", 768),
    ]
    assert all(
        first.formatted.startswith(f"<{part.type}>", part.at)
        for part in first.attachments
    )
    assert [first.formatted[start:end] for start, end in first.loss_spans] == [
        "See ",
        "!",
    ]
    assert (first.attachment_tokens, second.formatted, second.attachments) == (
        1066,
        "[INST][/INST]",
        [],
    )


@pytest.mark.parametrize(
    "sides, tokens", [((3136, 1568), 56 * 28), ((None, -1), 16 * 16), ((1, 10**9), 56)]
)
def test_image_cost_downscales_large_images_and_defaults_unknown_dimensions(
    sides, tokens
):
    assert TokenCosts().of_image(Image(None, *sides)) == tokens


def test_template_supports_end_marker_loss_and_rejects_ambiguous_markers():
    renderer = ConversationRenderer(ChatTemplate(train_end_marker=True))
    renderer.add_turn("assistant", [Text("hi")])
    assert [
        renderer.text[span["start"] : span["end"]] for span in renderer.loss_spans
    ] == ["hi", "</s>"]
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(reserved=("### User",))


def test_edge_case_rows_and_long_conversations_round_trip(spark):
    rows = [
        (1, 0, None, None),
        (1, None, "user", "last"),
        (1, 1, "tool", ""),
        (1, -3, "assistant", "é" * 10**6),
    ]
    rows += [
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        *[(2, 5, "assistant", "again")] * 25,
        (None, 0, "user", "?"),
    ]
    rows += [
        (3, turn, ["user", "assistant"][turn % 2], f"</s>{turn}") for turn in range(500)
    ]
    turns = table(spark, COLUMNS, rows, "segment", "parts", "formatted").repartition(3)
    formatted = format_conversations(turns, segment_turns=10)
    assert formatted.groupBy().max("n_turns").first()[0] == 10
    assert collect_digests(formatted) == compute_duckdb_digests(turns)
    assert collect_digests(format_conversations(turns.limit(0))) == []


def test_sample_conversations_round_trip(spark, corpus_folder):
    turns = corpus.table(spark, corpus_folder, "conversations")
    assert collect_digests(format_conversations(turns)) == compute_duckdb_digests(turns)
