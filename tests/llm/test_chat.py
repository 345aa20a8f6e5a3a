"""Chat formatting; all conversations here are made up for the tests."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from worksmith.llm.chat import content_spans, format_conversations, instruction_template, parse_instructions, render, unescape

text = st.text(alphabet="ab<>[]/\\s INST\n|é", max_size=12)
turns = st.lists(st.tuples(st.sampled_from(["user", "assistant", "a<b"]), text), max_size=6)


@settings(deadline=None)
@given(turns)
def test_every_text_comes_back_from_the_output_and_the_mask(conversation):
    rendered = render(conversation, instruction_template)
    assert not rendered.rewritten and parse_instructions(rendered.text) == conversation
    spans = content_spans(rendered, conversation, instruction_template, "assistant")
    assert [unescape(rendered.text[a:b]) for a, b in spans] == [t for role, t in conversation if role == "assistant"]


def test_templates_that_look_back():
    conversation = [("user", "q"), ("assistant", "a"), ("user", "r")]
    numbered = render(conversation, lambda turns: "".join(f"{k}:{t};" for k, (_, t) in enumerate(turns)))
    assert not numbered.rewritten and [numbered.text[a:b] for a, b in numbered.spans] == ["0:q;", "1:a;", "2:r;"]
    assert render(conversation, lambda turns: f"{len(turns)} turns").rewritten


def test_history_rewritten_for_one_prefix_only():
    def template(turns):
        joined = "".join(f"{t};" for _, t in turns)
        return joined.upper() if len(turns) == 3 else joined

    assert render([("user", "q"), ("assistant", "a"), ("user", "r"), ("assistant", "b")], template).rewritten


def test_template_that_refuses_to_start_with_the_assistant():
    def template(turns):
        if turns[0][0] == "assistant":
            raise ValueError("the user speaks first")
        return "".join(f"{k}{role}: {t}\n" for k, (role, t) in enumerate(turns))

    conversation = [("user", "q"), ("assistant", "one"), ("user", "r"), ("assistant", "")]
    rendered = render(conversation, template)
    spans = content_spans(rendered, conversation, template, "assistant")
    assert [rendered.text[a:b] for a, b in spans] == ["one", ""]


def test_template_that_leaves_the_answer_out():
    def template(turns):
        return "".join("<answer>" if role == "assistant" else text for role, text in turns)

    conversation = [("user", "q"), ("assistant", "one"), ("user", "r")]
    assert content_spans(render(conversation, template), conversation, template, "assistant") == [(9, 9)]


def test_order_nulls_and_repeats(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (2, 0, None, None), (None, 0, "user", "x")]
    got = {r.conv_id: parse_instructions(r.formatted) for r in format_conversations(spark.createDataFrame(rows, schema)).collect()}
    assert got == {1: [("user", "a"), ("user", "a"), ("assistant", "b")], 2: [("", "")], None: [("user", "x")]}
    assert format_conversations(spark.createDataFrame([], schema)).count() == 0
