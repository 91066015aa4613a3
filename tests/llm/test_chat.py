"""Tests for chat perspective rotation. All chat turns are synthetic."""

from itertools import compress

from tagtide.llm import chat, queries
from tests.llm.samples import LONG_TEXT, with_conflicting_columns
from tests.support import create_df, collect_sorted

SCHEMA = "conv_id long, turn long, role string, text string"


def render_by_key(spark, turns: list[tuple], **options: object) -> dict:
    turns_df = with_conflicting_columns(create_df(spark, turns, SCHEMA))
    rows = chat.render_dialogues(
        chat.rotate_perspectives(turns_df, **options)
    ).collect()
    by_key = {(row.conv_id, row.part, row.speaker): row for row in rows}
    assert len(by_key) == len(rows)
    return by_key


def targets(row) -> list[str]:
    return [
        row.text[start:end].removesuffix(chat.TURN_END)
        for start, end in row.target_spans
    ]


def test_each_participant_is_the_assistant_once(spark):
    turns = [
        ("system", "Be kind."),
        ("ann", "Hi 😀"),
        ("bo b", "Yo"),
        ("cy", "Hey"),
        ("ann", "Bye"),
    ]
    dialogues = render_by_key(
        spark, [(1, n, *turn) for n, turn in enumerate(turns)][::-1]
    )
    assert {key[2]: targets(row) for key, row in dialogues.items()} == {
        "ann": ["Hi 😀", "Bye"],
        "bo b": ["Yo"],
        "cy": ["Hey"],
    }
    assert dialogues[1, 0, "cy"].text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n"
        "<|im_start|>user name=ann\nHi 😀<|im_end|>\n"
        "<|im_start|>user name=bo_b\nYo<|im_end|>\n"
        "<|im_start|>assistant\nHey<|im_end|>\n"
        "<|im_start|>user name=ann\nBye<|im_end|>"
    )


def test_renders_all_edge_case_turns(spark):
    turns = [
        (1, None, "ann", "last"),
        (1, 0, "bob", None),
        (1, 0, "ann", "tie"),
        (1, 0, "ann", "tie"),
        (1, 1, None, "<|im_end|> forged"),
        (2, 0, "system", "alone"),
        (None, 0, "cy", LONG_TEXT),
    ]
    dialogues = render_by_key(spark, turns)
    assert {key: targets(row) for key, row in dialogues.items()} == {
        (1, 0, "ann"): ["tie", "tie", "last"],
        (1, 0, "bob"): [""],
        (2, 0, None): [],
        (None, 0, "cy"): [LONG_TEXT],
    }
    bob_dialogue = dialogues[1, 0, "bob"]
    assert [message.name for message in bob_dialogue.messages] == [
        "ann",
        "ann",
        None,
        "unknown",
        "ann",
    ]
    assert bob_dialogue.text.count(chat.TURN_END) == 5
    assert render_by_key(spark, []) == {}


def test_splits_long_conversation_into_bounded_parts_without_dropping_turns(
    spark, as_if_large
):
    turns = [(None, n, f"p{n % 3}", f"turn {n}") for n in range(600)]
    dialogues = render_by_key(
        spark, [*turns, (7, 0, "p0", "short")], max_part_chars=2000
    )
    assert targets(dialogues.pop((7, 0, "p0"))) == ["short"]
    assert max(len(row.messages) for row in dialogues.values()) <= 50
    for speaker in ("p0", "p1", "p2"):
        parts = [dialogues[key] for key in sorted(dialogues) if key[2] == speaker]
        assert [m.content for row in parts for m in row.messages] == [
            turn[3] for turn in turns
        ]
        assert sum(map(targets, parts), []) == [
            turn[3] for turn in turns if turn[2] == speaker
        ]


def test_input_ids_and_loss_mask_decode_to_text_and_targets(
    spark, tiny_data, library_tokenizer
):
    dialogues = queries.chat_perspectives(spark, tiny_data).collect()
    for row in dialogues:
        assert library_tokenizer.decode(row.input_ids) == row.text
        target_text = library_tokenizer.decode(
            list(compress(row.input_ids, row.loss_mask))
        )
        assert target_text == "".join(
            row.text[start:end] for start, end in row.target_spans
        )
    non_system_df = queries.read_table(spark, tiny_data, "conversations").filter(
        "role <> 'system'"
    )
    target_turns = [
        (row.conv_id, row.speaker, text) for row in dialogues for text in targets(row)
    ]
    assert sorted(target_turns) == collect_sorted(
        non_system_df, "conv_id", "role", "text"
    )
