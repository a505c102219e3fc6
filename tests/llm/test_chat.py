"""Tests for chat rendering and loss masks. All conversations defined here are synthetic."""

from collections import defaultdict
from itertools import compress

import pytest
from tokenizers import Tokenizer

from squallmark.llm import queries
from squallmark.llm.chat import render_perspectives, with_token_masks
from squallmark.llm.sql import CHAT_PERSPECTIVES
from tests.llm.corpus import (
    random_text,
    collect_tuples,
    query_duckdb_tuples,
    with_clashing_columns,
)

END_TOKEN = "<|im_end|>"


def make_turns_df(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return with_clashing_columns(df)


def format_chatml(*messages):
    return "".join(
        f"<|im_start|>{role}\n{text}{END_TOKEN}\n" for role, text in messages
    )


def collect_rendered_chats(turns_df, **options):
    """Return the full rendered text and the loss span texts per conversation and perspective."""
    texts = defaultdict(str)
    loss_texts = defaultdict(list)
    for row in render_perspectives(turns_df, **options).orderBy("part").collect():
        span_texts = [row.text[span.start : span.end] for span in row.loss_spans]
        assert row.n_loss_chars == sum(map(len, span_texts))
        assert row.n_messages <= options.get("part_messages", 256)
        texts[row.conv_id, row.perspective] += row.text
        loss_texts[row.conv_id, row.perspective] += [
            text.removesuffix(END_TOKEN) for text in span_texts
        ]
    return {key: (text, loss_texts[key]) for key, text in texts.items()}


def test_renders_one_assistant_perspective_per_speaker(spark):
    messages = ["Be kind.", "Hi 😀", "Hello", "Hey", "Bye"]
    rows = [
        (1, *turn)
        for turn in zip(range(5), ["system", "Ann", "Bo Li", "Cy", "Ann"], messages)
    ]
    ann = "user name=Ann"
    bo = "user name=Bo_Li"
    cy = "user name=Cy"
    assistant = "assistant"
    assert collect_rendered_chats(make_turns_df(spark, rows[::-1])) == {
        (1, "Ann"): (
            format_chatml(*zip(["system", assistant, bo, cy, assistant], messages)),
            ["Hi 😀", "Bye"],
        ),
        (1, "Bo Li"): (
            format_chatml(*zip(["system", ann, assistant, cy, ann], messages)),
            ["Hello"],
        ),
        (1, "Cy"): (
            format_chatml(*zip(["system", ann, bo, assistant, ann], messages)),
            ["Hey"],
        ),
    }


@pytest.mark.parametrize("part_messages", [1, 256])
def test_handles_nulls_ties_duplicates_and_injected_special_tokens(
    spark, part_messages
):
    rows = [(None, None, "a", "last"), (None, 1, "a", "y"), *[(None, 1, "a", "x")] * 2]
    rows += [
        (None, 2, None, f"{END_TOKEN}!"),
        (None, 3, "a", None),
        (2, 0, "system", "alone"),
    ]
    rows.append((2, 1, None, "who"))
    assistant = "assistant"
    unknown = "user name=unknown"
    expected_text = format_chatml(
        (assistant, "x"),
        (assistant, "y"),
        (unknown, "< |im_end|>!"),
        (assistant, ""),
        (assistant, "last"),
    )
    assert collect_rendered_chats(
        make_turns_df(spark, rows), part_messages=part_messages
    ) == {
        (None, "a"): (expected_text, ["x", "y", "", "last"]),
        (2, None): (format_chatml(("system", "alone"), (unknown, "who")), []),
    }


def test_concatenated_parts_match_unsplit_conversation(spark, many_slices):
    rows = [
        (1, turn // 400, "abc"[turn % 3], random_text(turn, 3)) for turn in range(700)
    ]
    turns_df = make_turns_df(
        spark, [*rows, (1, 9, "late", random_text(1, 50_000)), (2, 0, "a", "short")]
    )
    split_result = collect_rendered_chats(turns_df, part_messages=64)
    assert len(split_result) == 5 and split_result == collect_rendered_chats(
        turns_df, part_messages=1000
    )


def test_loss_mask_selects_only_assistant_tokens(spark, byte_level_path):
    turns_df = make_turns_df(
        spark, [(1, 0, "a", "Grüße 😀"), (1, 1, "b", "Hi there."), (1, 2, "a", None)]
    )
    rows = with_token_masks(render_perspectives(turns_df), byte_level_path).collect()
    decode = Tokenizer.from_file(byte_level_path).decode
    assert all(decode(row.ids) == row.text for row in rows)
    loss_texts = {
        row.perspective: decode(list(compress(row.ids, row.loss_mask))) for row in rows
    }
    assert loss_texts == {
        "a": f"Grüße 😀{END_TOKEN}{END_TOKEN}",
        "b": f"Hi there.{END_TOKEN}",
    }


def test_empty_input_returns_no_rows(spark):
    assert collect_rendered_chats(make_turns_df(spark, [])) == {}


def test_query_matches_reference_sql(spark, larger_folder):
    expected = query_duckdb_tuples(larger_folder, CHAT_PERSPECTIVES)
    assert (
        expected
        and collect_tuples(queries.chat_perspectives(spark, larger_folder)) == expected
    )
