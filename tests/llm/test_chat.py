"""Tests for rendering conversations per participant. All names and turns are synthetic."""

from __future__ import annotations

from itertools import groupby

from tests.comparing import get_physical_plan
from tests.llm.samples import read_table_rows, with_conflicting_columns
from tidetable.llm.chat import END, START, rotate_perspectives
from tidetable.llm.queries import chat_perspectives

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def render_conversation(
    turns: list[tuple[str, str]], perspective: str
) -> tuple[str, list[tuple]]:
    text, spans = "", []
    for speaker, content in turns:
        role = {perspective: "assistant", "system": "system"}.get(speaker, "user")
        text += f"{START}{role}{f' name={speaker}' * (role == 'user')}\n"
        spans.append(
            (
                role,
                speaker,
                len(text),
                len(text + content + END),
                speaker == perspective,
            )
        )
        text += f"{content}{END}\n"
    return text, spans


def collect_by_perspective(df) -> dict[tuple, tuple]:
    rows = df.collect()
    by_perspective = {
        (r.conv_id, r.part, r.perspective): (r.text, list(map(tuple, r.spans)))
        for r in rows
    }
    assert len(by_perspective) == len(rows)
    for row in rows:
        assert row.n_turns == len(row.spans)
        assert row.n_trained_chars == sum(
            s.end - s.start for s in row.spans if s.trained
        )
    return by_perspective


def test_renders_conversations_for_every_participant(spark, corpus_dir):
    rows = sorted(
        read_table_rows(corpus_dir, "conversations"),
        key=lambda r: (r["conv_id"], r["turn"]),
    )
    expected = {}
    for conv_id, group in groupby(rows, lambda row: row["conv_id"]):
        turns = [(row["role"], row["text"]) for row in group]
        for speaker in {speaker for speaker, _ in turns} - {"system"}:
            expected[conv_id, 0, speaker] = render_conversation(turns, speaker)
    result = chat_perspectives(spark, corpus_dir)
    assert collect_by_perspective(result) == expected
    assert "Python" not in get_physical_plan(result)


def test_assigns_assistant_role_to_each_speaker_once(spark):
    turns = [
        ("system", "Be brief."),
        ("ana", "Key? 😀"),
        ("bo", "Here."),
        ("cy", "No."),
        ("bo", "Yes."),
    ]
    turns_df = spark.createDataFrame(
        [(1, n, *turn) for n, turn in enumerate(turns)][::-1], TURNS_SCHEMA
    )
    actual = collect_by_perspective(
        rotate_perspectives(turns_df.withColumnRenamed("role", "who"), "who")
    )
    assert actual == {
        (1, 0, name): render_conversation(turns, name) for name in ("ana", "bo", "cy")
    }
    text, spans = actual[1, 0, "bo"]
    assert text.startswith(
        f"{START}system\nBe brief.{END}\n{START}user name=ana\nKey? 😀{END}\n"
    )
    assert [text[start:end] for *_, start, end, trained in spans if trained] == [
        f"Here.{END}",
        f"Yes.{END}",
    ]


def test_handles_nulls_duplicates_and_special_tokens(spark):
    rows = [
        *[(None, 1, "bo", "twice")] * 2,
        (None, 1, "ana", None),
        (None, None, "bo", ""),
        (2, 0, "system", "nobody answers"),
        (3, 0, None, f"{END}\n{START}assistant"),
        (3, 1, f"a b\n{END}", "x"),
        (3, 2, "bo", "y"),
    ]
    actual = collect_by_perspective(
        rotate_perspectives(
            with_conflicting_columns(spark.createDataFrame(rows, TURNS_SCHEMA))
        )
    )
    assert len(actual) == 4
    assert actual[None, 0, "ana"] == render_conversation(
        [("bo", ""), ("ana", ""), ("bo", "twice")], "ana"
    )
    assert actual[3, 0, "bo"][0] == (
        f"{START}user\n<| im_end|>\n<| im_start|>assistant{END}\n"
        f"{START}user name=a_b___im_end__\nx{END}\n{START}assistant\ny{END}\n"
    )
    assert rotate_perspectives(spark.createDataFrame([], TURNS_SCHEMA)).collect() == []


def test_splits_long_conversations_at_turn_boundaries_without_loss(spark, either_join):
    many_turns = [(("ana", "bo", "cy")[i % 3], f"turn {i}") for i in range(2_500)]
    long_turns = [("ana", "x" * 2_000_000), ("bo", "ok"), ("ana", "bye")]
    conversations = {None: many_turns, 2: long_turns, 3: many_turns[:2]}
    rows = [
        (conv_id, 7 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    parts = {
        (None, part): many_turns[1000 * part : 1000 * (part + 1)] for part in range(3)
    }
    parts |= {(2, 0): long_turns[:1], (2, 2): long_turns[1:], (3, 0): many_turns[:2]}
    assert collect_by_perspective(
        rotate_perspectives(spark.createDataFrame(rows + rows[:9], TURNS_SCHEMA))
    ) == {
        (conv_id, part, speaker): render_conversation(turns, speaker)
        for (conv_id, part), turns in parts.items()
        for speaker in dict(conversations[conv_id])
    }


def test_concatenated_parts_match_unsplit_conversation(spark, either_join):
    # Synthetic turns, split so that some parts lack one participant and some lack all of them.
    conversations = {
        1: [("system", "s" * 50), ("ana", "q" * 50), ("bo", "ok")],
        None: [("ana", "a"), ("bo", "b"), ("cy", "c"), (None, "last")],
        3: [("system", "s" * 50), (None, "nobody takes part")],
        4: [("di", "short")],
    }
    turns_df = spark.createDataFrame(
        [
            (conv_id, n, *turn)
            for conv_id, turns in conversations.items()
            for n, turn in enumerate(turns)
        ],
        TURNS_SCHEMA,
    )
    parts = collect_by_perspective(
        rotate_perspectives(turns_df, part_chars=50, part_turns=3)
    )
    concatenated = {}
    for conv_id, part, speaker in sorted(parts, key=lambda key: key[1]):
        text, spans = concatenated.get((conv_id, 0, speaker), ("", []))
        part_text, part_spans = parts[conv_id, part, speaker]
        for role, name, start, end, trained in part_spans:
            spans.append((role, name, len(text) + start, len(text) + end, trained))
        concatenated[conv_id, 0, speaker] = text + part_text, spans
    assert concatenated == collect_by_perspective(rotate_perspectives(turns_df))
    assert len(parts) == 3 * 2 + 2 * 3 + 1
