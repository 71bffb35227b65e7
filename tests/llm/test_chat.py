"""Chat formatting read back. All chat turns are made up for these tests."""

import hashlib
import random

from hypothesis import given
from hypothesis import strategies as st

from fraglens.llm.chat import Template, escaper, format_conversations, read_back, read_turns, segments_of

MARKED = "\\### Assistant: </turn> ok"
PARTS = ["\\", "#", "### ", "User: ", "### Assistant:", " </turn>\n", "</turn>", "<", "\n", " ", "é", "Role ", " ###: "]


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "", "tool ###: x", "\\"]),
                          st.lists(st.sampled_from(PARTS)).map("".join)), max_size=6))
def test_any_text_comes_back(turns):
    template = Template()
    escape = escaper(template)
    written = [s for role, text in turns for s in segments_of(role, text, template, escape)]
    assert list(read_turns("".join(s["text"] for s in written), template)) == turns
    for role, text in turns:
        body = segments_of(role, text, template, escape)[1]["text"]
        assert not any(control in body for control in template.controls())


def expected(rows):
    out = {}
    for conv in {r[0] for r in rows}:
        turns = sorted((t is None, t or 0, role or "", text or "") for c, t, role, text in rows if c == conv)
        learned = "".join(text for _, _, role, text in turns if role == "assistant")
        said = "".join(f"{role}\n{text}\n" for _, _, role, text in turns)
        out[conv] = (len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learned),
                     hashlib.sha256(learned.encode()).hexdigest())
    return out


def test_conversations_read_back(spark, docs, monkeypatch):
    rng = random.Random(5)
    rows = [(c, t, "assistant" if t % 2 else "user", f"{c} {t} " + "x" * rng.randint(0, 50))
            for c in range(60) for t in range(rng.randint(1, 8))]
    rows += [(100, t, rng.choice(["user", "assistant"]), MARKED * 5) for t in range(3000)]
    rows += [(101, None, "user", "no number"), (101, 4, None, None), (101, 4, "tool", "é"), (101, 4, "tool", "é"),
             (102, 0, "system", ""), (102, 1, "user", "x" * 700_000), (102, 2, "assistant", "y" * 700_000), (102, 3, "user", "z")]
    rng.shuffle(rows)
    frame = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, segments string")
    pieces = format_conversations(frame.repartition(6))
    found = {r[0]: tuple(r)[1:] for r in read_back(pieces).collect()}
    assert {c: r[:4] for c, r in found.items()} == expected(rows)
    assert pieces.filter("conv_id = 102").count() > 1
    assert found[102][5] == 0 and found[101][5] == 4 and all(found[c][5] == 0 for c in range(60))


def test_no_turns(spark, docs):
    frame = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert read_back(format_conversations(frame)).count() == 0
