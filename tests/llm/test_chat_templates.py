"""The template language: templates as model makers write them, and errors for what it lacks."""

from __future__ import annotations

import pytest

from threadwork.llm.chat import TemplateError, compile_template

# Conversations made up for these tests.
TALK = [{"role": "system", "text": "Be kind."}, {"role": "user", "text": "Hi"}, {"role": "assistant", "text": "Hello"}]

SYSTEM_FIRST = """
{#- The system text goes into the first turn. -#}
{%- if messages[0]['role'] == 'system' %}
    {%- set system = messages[0].text | trim + '\\n' %}
    {%- set turns = messages[1:] %}
{%- else %}
    {%- set turns = messages %}
{%- endif %}
{{- bos_token }}
{%- for message in turns %}
    {%- if (message.role == 'user') != (loop.index0 % 2 == 0) %}
        {{- raise_exception('roles must alternate') }}
    {%- endif %}
    {%- set lead = system if loop.first and system is defined else '' %}
    {{- '[' + message.role + '] ' + lead + message.text + '\\n' }}
{%- endfor %}
{%- if prompt is defined and prompt %}[assistant] {% endif %}"""


def written(template, messages, **given):
    return "".join(text for text, _ in compile_template(template, given)(iter(messages)))


def test_system_text_moves_into_the_first_turn():
    want = "<s>[user] Be kind.\nHi\n[assistant] Hello\n"
    assert written(SYSTEM_FIRST, TALK, bos_token="<s>") == want
    assert written(SYSTEM_FIRST, TALK, bos_token="<s>", prompt=True) == want + "[assistant] "
    assert written(SYSTEM_FIRST, TALK[1:]) == "[user] Hi\n[assistant] Hello\n"
    with pytest.raises(TemplateError, match="alternate"):
        written(SYSTEM_FIRST, TALK[2:])


@pytest.mark.parametrize("template, want", [
    ("a {%- if true -%} b {%- endif %} c", "ab c"),
    ("{{ 'x' if 1 == 2 else 'y' if none is none else 'z' }}", "y"),
    ("{{ 'el' in 'hello' }}{{ 'role' in messages[0] }}{{ 'a' not in 'b' }}", "TrueTrueTrue"),
    ("{{ missing }}{{ missing is not defined }}{{ missing or 'usual' }}", "Trueusual"),
    ("{% set n = 1 %}{% for m in messages %}{% set n = 2 %}{{ n }}{% endfor %}{{ n }}", "2221"),
    ("{% if missing and missing.role %}a{% else %}b{% endif %}", "b"),
])
def test_small_templates(template, want):
    assert written(template, TALK) == want


def test_no_messages():
    assert written("{% if messages and messages[0].role == 'system' %}a{% endif %}b", []) == "b"


@pytest.mark.parametrize("template", [
    "{{ messages[2] }}", "{{ messages[0:] }}", "{{ missing.role }}", "{{ open('x') }}", "{{ 'a' | tojson }}", "{% macro f() %}",
    "{{ 1 is odd }}", "{% set a, b = 1 %}", "{{ 'a' ~ 'b' }}", "{{ 3 % 0 }}", "{% for m in messages %}{% endfor %}"
    "{% for m in messages %}{% endfor %}"])
def test_what_is_not_supported_raises(template):
    with pytest.raises(TemplateError):
        written(template, TALK)
