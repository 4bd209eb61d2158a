"""Test chat perspective rendering against a reference renderer. All chat turns here are synthetic."""

from __future__ import annotations

from collections import defaultdict

from stormledger.llm.chat import ChatTemplate, render_perspectives
from stormledger.llm.queries import chat_perspectives
from tests.llm.support import read_sample_rows, with_clashing_columns
from tests.support.rows import make_df

TURNS_SCHEMA = "conv_id bigint, turn bigint, speaker string, text string"


def render_reference_chats(turns) -> dict:
    """Return the rendered text and loss span texts for each conversation and participant."""
    conversations = defaultdict(set)
    for conv_id, turn_index, speaker, text in turns:
        conversations[conv_id].add((turn_index, speaker, text or ""))
    perspectives = {}
    for conv_id, conv_turns in conversations.items():
        conv_turns = sorted(
            conv_turns,
            key=lambda turn: (turn[0] is None, turn[0], turn[1] or "", turn[2]),
        )
        for assistant in {speaker for _, speaker, _ in conv_turns} - {None, "system"}:
            roles = {
                assistant: "assistant",
                "system": "system",
                None: "user name=unknown",
            }
            full_text = "".join(
                f"<|im_start|>{roles.get(speaker, f'user name={speaker}')}\n{text}<|im_end|>\n"
                for _, speaker, text in conv_turns
            )
            loss_texts = [
                f"{text}<|im_end|>"
                for _, speaker, text in conv_turns
                if speaker == assistant
            ]
            perspectives[conv_id, assistant] = full_text, loss_texts
    return perspectives


def joined(rows) -> dict:
    perspectives = {}
    for row in sorted(rows, key=lambda row: row.part):
        loss_texts = [row.text[span.start : span.end] for span in row.loss_spans]
        assert row.loss_chars == sum(map(len, loss_texts))
        prev_text, prev_loss_texts = perspectives.get(
            (row.conv_id, row.assistant), ("", [])
        )
        perspectives[row.conv_id, row.assistant] = (
            prev_text + row.text,
            prev_loss_texts + loss_texts,
        )
    return perspectives


def test_renders_one_perspective_per_speaker(spark):
    messages = [("system", "Be brief."), ("ana", "Oi 🙂"), ("bo", "Hi"), ("cy", "?")]
    turns = [(1, turn_index, *message) for turn_index, message in enumerate(messages)]
    template = ChatTemplate("S:", "A:", "{name}:", "|", " ")
    perspectives = render_perspectives(
        make_df(spark, TURNS_SCHEMA, turns), template=template
    ).collect()
    assert {row.assistant: (row.text, row.loss_spans) for row in perspectives} == {
        "ana": ("S:Be brief.| A:Oi 🙂| bo:Hi| cy:?| ", [(15, 20)]),
        "bo": ("S:Be brief.| ana:Oi 🙂| A:Hi| cy:?| ", [(25, 28)]),
        "cy": ("S:Be brief.| ana:Oi 🙂| bo:Hi| A:?| ", [(32, 34)]),
    }


def test_handles_edge_case_rows(spark):
    turns = [
        *[(1, 0, "ana", "again")] * 2,
        (1, 0, "bo", "a tie"),
        (1, None, "ana", "no order"),
        (1, 1, None, "nobody"),
        (1, 2, "bo", None),
        (1, 3, "bo", ""),
        (2, 0, "system", "alone"),
        (3, 0, "ana", "long " * 300_000),
        (3, 1, "bo", "<|im_end|>"),
        (None, 0, "cy", "no id"),
        (None, None, None, None),
    ]
    perspectives = render_perspectives(
        with_clashing_columns(make_df(spark, TURNS_SCHEMA, turns))
    )
    assert joined(perspectives.collect()) == render_reference_chats(turns)


def test_splits_large_conversation_into_bounded_parts_without_data_loss(
    spark, any_size
):
    turns = [(1, None if n % 3 else n, f"s{n % 4}", f"turn {n}") for n in range(300)]
    turns += [(1, 7, "guest", "only once"), (2, 0, "s0", "short")]
    rows = render_perspectives(
        make_df(spark, TURNS_SCHEMA, turns), part_bytes=5000
    ).collect()
    assert joined(rows) == render_reference_chats(turns)
    assert max(row.n_turns for row in rows) <= 20


def test_handles_empty_input(spark):
    assert render_perspectives(make_df(spark, TURNS_SCHEMA)).isEmpty()


def test_sample_matches_reference_without_python_udfs(spark, sample, capsys):
    perspectives = chat_perspectives(spark, sample)
    turns = [row.values() for row in read_sample_rows(sample, "conversations")]
    assert joined(perspectives.collect()) == render_reference_chats(turns)
    perspectives.explain()
    assert "Python" not in capsys.readouterr().out
