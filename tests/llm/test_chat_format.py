"""Templates, and conversations read back from their formatted text.  All turns are made up."""

import random

import pytest

from logfan.llm.chat_format import (
    TemplateError,
    compile_template,
    escape,
    fold,
    format_conversations,
    parse,
    read_turns,
    unescape,
)

DDL = "conv_id long, turn int, role string, text string, formatted string"


def test_template_language():
    render = compile_template(
        "{{ 'a' + \"b\" | upper }}{% for t in turns %}{% if t.role == 'x' and not t.off %}[{{ t.text | trim }}]"
        "{% elif t.role != 'y' %}({% generation %}{{ t.text }}{% endgeneration %}){% else %}-{% endif %}{% endfor %}{{ missing.name }}"
    )
    text, spans = render({"turns": [{"role": "x", "text": " 1 "}, {"role": "z", "text": "{{ 2 }}"}, {"role": "y"}]})
    assert text == "aB[1]({{ 2 }})-"
    assert [text[a:b] for a, b in spans] == ["{{ 2 }}"]


def test_constants_are_folded():
    assert fold(parse("a{{ 'b' + 'c' }}{% if 'x' == 'x' %}d{% else %}{{ e }}{% endif %}f")) == ("block", [("write", ("constant", "abcdf"))])


@pytest.mark.parametrize("bad", ["{% for x %}{% endfor %}", "{% if a %}", "{{ a b }}", "{{ a | exec }}", "{{ f(x) }}", "{% import os %}", "{{ '' }}{% endif %}", "{{ }}"])
def test_bad_templates_fail_at_once(bad):
    with pytest.raises(TemplateError):
        compile_template(bad)


def test_escape_is_reversible():
    rng = random.Random(10)
    for _ in range(5000):
        text = "".join(rng.choices(["\\", "<", "turn>", "text>", "/turn>", "</turn>", "\n", "é", "<turn>"], k=8))
        assert unescape(escape(text)) == text
        assert not any(c in escape(text) for c in ("<turn>", "<text>", "</turn>"))


def test_round_trip(spark):
    rng = random.Random(11)
    pieces = ["hello", "</turn>\n<turn>", "\\", "<text>", "\n", "", "𝄞 é", "{{ x }}", "<"]
    rows = [(c, t, rng.choice(["user", "assistant", "system", None, "</turn>"]), rng.choice([None, "".join(rng.choices(pieces, k=5))]), "x") for c in range(60) for t in range(rng.randrange(1, 7))]
    rows += [(99, None, "user", "no turn", ""), (99, 0, "assistant", "tie", ""), (99, 0, "assistant", "tie", "")]
    found = {r.conv_id: r for r in read_turns(format_conversations(spark.createDataFrame(rows, DDL).repartition(5))).collect()}
    for conv in {r[0] for r in rows}:
        turns = sorted(((r[1] is not None, r[1] or 0, r[2] or "", r[3] or "") for r in rows if r[0] == conv))
        assert [(t.role, t.text) for t in found[conv].turns] == [t[2:] for t in turns]
        assert found[conv].learned == "".join(t[3] for t in turns if t[2] == "assistant")


def test_empty_table(spark):
    assert read_turns(format_conversations(spark.createDataFrame([], DDL))).count() == 0
