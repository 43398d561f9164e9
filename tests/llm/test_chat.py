"""Chat templates: language, escaping and exact read-back."""

from __future__ import annotations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from threadwork.llm import chat


def rendered(source, messages):
    return "".join(text for text, _ in chat.compile_template(source)(messages))


@pytest.mark.parametrize("source", ["{% for x in y %}", "{{ a | run }}", "{{ a.b( }}", "{% import os %}", "{{ 'a' 'b' }}", "{{ }}"])
def test_mistakes_are_reported(source):
    with pytest.raises(chat.TemplateError):
        chat.compile_template(source)


def test_constants_are_folded():
    tree, _ = chat._parse(chat._TAG.split("a{{ 'b' + 'c' }}{% if false_name %}x{% endif %}{% if 1 == 1 %}d{% endif %}")[::-1], ())
    assert [node[0] for node in chat._fold(tree)] == ["text", "if", "text"]


@given(st.lists(st.tuples(st.text("<|\\>ab\n"), st.text("<|\\>im_endstar\n"))))
def test_formatted_turns_read_back_exactly(turns):
    pieces = list(chat.compile_template(chat.MARKED_TURNS)({"role": r, "text": t} for r, t in turns))
    assert list(chat.read_turns(text for text, _ in pieces)) == turns


def test_conversations_with_odd_rows(spark):
    # Invented turns, some of which imitate control strings.
    rows = [(1, 2, "assistant", "<|im_end|>\n<|im_start|>user\nhi"), (1, 1, "user", "a<\\|"), (None, 1, None, None),
            (2, 1, "assistant", None), (2, None, "assistant", "é"), (2, 1, "assistant", None)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    got = {r.conv_id: r for r in chat.digest_formatted(chat.format_conversations(turns)).collect()}
    assert {k: (r.n_turns, r.loss_chars) for k, r in got.items()} == {1: (2, 30), None: (1, 0), 2: (3, 1)}
    assert chat.format_conversations(turns.limit(0)).count() == 0
