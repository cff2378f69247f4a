"""Conversation repair and chat formatting against direct computations on made-up turns."""

from __future__ import annotations

import heapq
import random

import pytest

from orderflow.llm import chat_template
from orderflow.llm.chat_template import ChatTemplate, Escaper, TemplateError, fold, format_chats, parse
from orderflow.llm.conversation_repair import repair_plans, repaired_turns
from orderflow.llm.repair_grammar import SYMBOLS, cheapest_repairs

NEXT = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
SCHEMA = "conv_id long, turn long, role string, text string, conv string, audit string"


def search(symbols):
    """The cheapest repair by a search over all edits, the smallest audit first."""
    waiting, seen = [(0, "", 0, 0)], set()
    while waiting:
        cost, audit, place, state = heapq.heappop(waiting)
        if place == len(symbols) and state in (0, 3):
            return cost, audit
        if (place, state) in seen:
            continue
        seen.add((place, state))
        ways = [(3, "I", 0, role) for role in "ua"]
        if place < len(symbols):
            symbol, extra = symbols[place], 3 * (symbols[place] in "SUAO")
            heapq.heappush(waiting, (cost + 4, audit + "D", place + 1, state))
            if symbol not in "bd":
                ways += [(extra, "K", 1, symbol.lower()), (3 + extra, "R", 1, "u"), (3 + extra, "R", 1, "a")]
        for more, edit, step, role in ways:
            if role in NEXT[state]:
                heapq.heappush(waiting, (cost + more, audit + edit, place + step, NEXT[state][role]))


def test_cheapest_repairs_equal_a_search():
    rng = random.Random(1)
    sequences = ["".join(rng.choices(SYMBOLS, k=rng.randint(0, 12))) for _ in range(500)]
    sequences += ["".join(rng.choices("uauauaSsb", k=1500)), "u" * 1200, ""]
    found = cheapest_repairs(sequences)
    assert all(found[s] == search(s) for s in set(sequences))
    assert cheapest_repairs([]) == {}


def chat(spark, rows):
    """Turns with further columns whose names also occur inside the operators."""
    return spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA)


def test_repair_of_each_fault(spark):
    turns = chat(
        spark,
        [
            (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So."),
            (2, 0, "user", "Why?"), (2, 3, "user", "Why?"), (2, 5, "assistant", "Because \n"),
            (3, None, None, None), (3, 4, "tool", "12."),
            (4, 0, "user", " \t"),
            (None, 0, "assistant", "Yes!"),
        ],
    )
    plans = repair_plans(turns)
    found = {row.conv_id: tuple(row)[1:] for row in plans.collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert found[1] == (0, 0, 0, 0, 0, 0, "KKK")
    assert found[2] == (3, 0, 1, 1, 1, 7, "KDK")
    assert found[3] == (0, 1, 0, 0, 1, 8, "DD")
    assert found[4] == (0, 1, 0, 0, 0, 4, "D")
    assert found[None] == (0, 0, 0, 0, 0, 3, "IK")
    fixed = [tuple(row) for row in repaired_turns(turns, plans).collect()]
    assert [row[1:] for row in fixed if row[0] == 2] == [(0, "user", "Why?", "K"), (1, "assistant", "Because \n", "K")]
    assert [row[1:] for row in fixed if row[0] is None] == [(0, "user", "", "I"), (1, "assistant", "Yes!", "K")]
    assert {row[0] for row in fixed} == {None, 1, 2}


def test_repair_of_a_very_long_conversation(spark):
    """Made-up chat of thousands of turns, longer than any block or batch."""
    rows = [(1, k, ("user", "assistant")[k % 2], f"Turn {k}.") for k in range(9000) if k % 1000 != 7]
    plans = repair_plans(chat(spark, rows))
    row = plans.first()
    assert (row.gaps, row.illegal) == (9, 9)
    assert (row.cost, row.audit) == search("".join(r[2][0] for r in rows))
    roles = [r.role for r in repaired_turns(chat(spark, rows), plans).collect()]
    assert roles == ["user", "assistant"] * (len(roles) // 2)


def test_empty_tables(spark):
    empty = chat(spark, [])
    assert repair_plans(empty).count() == 0
    assert repaired_turns(empty, repair_plans(empty)).count() == 0
    assert format_chats(empty, ChatTemplate("{{ 'x' }}", [])).count() == 0


def render(source, messages=(("user", "Hi "), ("assistant", "Yo")), controls=(), **names):
    return list(ChatTemplate(source, controls, **names).render(messages))


def test_template_language():
    loop = "{% for message in messages %}BODY{% endfor %}"
    assert "".join(t for t, _ in render(loop.replace("BODY", "{{ loop.index }}{{ message.role }}:{{ message.text | trim }};"))) == "1user:Hi;2assistant:Yo;"
    assert "".join(t for t, _ in render(loop.replace("BODY", "{% if loop.first %}a{% elif message.role == 'assistant' and not loop.first %}b{% else %}c{% endif %}"))) == "ab"
    assert [t for t, learned in render(loop.replace("BODY", "<{% generation %}{{ message.text }}{% endgeneration %}>")) if learned] == ["Hi ", "Yo"]
    assert render("{{ bos + 'x' }}", bos="<s>") == [("<s>x", False)]
    assert render("{{ 1 + 2 }}{% if 'a' == 'b' or 1 != 1 %}no{% else %}yes{% endif %}") == [("3", False), ("yes", False)]


def test_constants_are_folded():
    block = parse("{{ 'a' + ('b' + 'c') | trim }}")[0]
    assert fold(block.value, Escaper([])).value == "abc"


@pytest.mark.parametrize(
    "source",
    ["{{ message.role }}", "{{ messages.__class__ }}", "{{ open('x') }}", "{% for x in y %}{% endfor %}", "{% if 1 %}", "{% endif %}", "{{ }}", "{{ 'a' | upper }}", "{{ (1 }}", "{{ 1 1 }}",
     "{% for message in messages %}{{ message.__class__ }}{% endfor %}", "{% generation %}{% generation %}{% endgeneration %}{% endgeneration %}", "{% if 1 %}{% else %}{% else %}{% endif %}"],
)
def test_refused_templates(source):
    with pytest.raises(TemplateError):
        ChatTemplate(source, [])


def test_control_strings_in_texts_come_back():
    escaper, rng = Escaper(["[INST]", "[/INST]", "</s>"]), random.Random(2)
    for _ in range(2000):
        text = "".join(rng.choices(["[", "\\", "INST]", "/INST]", "<", "/s>", "a", "é", "\n"], k=rng.randint(0, 9)))
        safe = escaper.escape(text)
        assert escaper.unescape(safe) == text
        assert not any(control in safe for control in ("[INST]", "[/INST]", "</s>"))
    with pytest.raises(TemplateError):
        Escaper(["<<a>>"])


def test_formatted_rows(spark):
    template = ChatTemplate("^{% for message in messages %}<{{ message.role }}>{% generation %}{{ message.text | escape }}{% endgeneration %}{% endfor %}$", ["<user>"])
    rows = [(1, 1, "assistant", "é<user>"), (1, 0, "user", "a"), (1, 1, "assistant", "é<user>"), (2, None, None, None)]
    found = {row.conv_id: row for row in format_chats(chat(spark, rows), template).collect()}
    assert found[1].formatted == "^<user>a<assistant>é<\\user><assistant>é<\\user>$"
    assert [found[1].formatted[s.start : s.stop] for s in found[1].learned] == ["a", "é<\\user>", "é<\\user>"]
    assert (found[2].formatted, found[2].learned) == ("^<>$", [])


def test_long_chats_go_on_in_further_rows(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(chat_template, "ROW_CHARS", 20)
    template = ChatTemplate("{% for message in messages %}<{{ message.text }}>{% endfor %}", [])
    turns = pa.RecordBatch.from_pydict({"conv": [1] * 9, "role": ["user"] * 9, "text": [str(k) * 5 for k in range(9)]})
    schema = pa.schema([("conv", pa.int64()), ("part", pa.int64()), ("formatted", pa.string()), ("learned", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))])
    parts = [row for batch in chat_template._format(template, schema)([turns]) for row in batch.to_pylist()]
    assert [p["part"] for p in parts] == list(range(len(parts))) and len(parts) == 3
    assert all(p["formatted"].startswith("<") and p["formatted"].endswith(">") for p in parts)
    assert "".join(p["formatted"] for p in parts) == "".join(f"<{str(k) * 5}>" for k in range(9))
