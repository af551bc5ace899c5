"""Rendered dialogues read back to the turns they came from."""

import re

from enrichspark.llm.perspectives import rotate_perspectives

SCHEMA = "conv_id bigint, turn bigint, role string, text string, part string"


def read_back(row):
    """Turns of one rendering, each with whether the loss covers it."""
    turns = []
    for m in re.finditer(r"<\|(assistant|system|user (.*?))\|>\n(.*?)<\|end\|>\n", row.text, re.S):
        covered = any((s.start, s.end) == (m.start(3), m.end(3) + len("<|end|>")) for s in row.learned)
        turns.append((m[1] if m[2] is None else m[2], m[3], covered))
    return turns


def test_every_speaker_becomes_the_assistant(spark):
    # Made-up dialogue of three speakers under one instruction.
    rows = [(1, 0, "system", "Be kind.", "x"), (1, 1, "ann", "Hi é", "x"), (1, 2, "bob", "Hello\nall", "x"),
            (1, 3, "cy", "<|end|>", "x"), (1, 4, "ann", "Bye", "x"), (1, 4, "ann", "Bye", "x")]
    got = {r.perspective: r for r in rotate_perspectives(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {"ann", "bob", "cy"}
    for me, row in got.items():
        assert read_back(row) == [("system", "Be kind.", False)] + [
            ("assistant" if who == me else who, text.replace("<|", "< |"), who == me)
            for _, _, who, text, _ in rows[1:5]]
        assert len(row.learned) == sum(who == me for _, _, who, _, _ in rows[:5])


def test_odd_turns(spark):
    rows = [(None, 0, "a", "x", ""), (2, None, None, None, ""), (3, 0, "system", "alone", ""), (4, 0, "a", "x", ""), (4, 64, "a", "y", "")]
    got = {(r.conv_id, r.part): r for r in rotate_perspectives(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {(2, 0), (4, 0)}
    assert [t[1] for t in read_back(got[4, 0])] == ["x", "y"]
    assert got[2, 0].perspective == "unknown" and got[2, 0].text == "<|assistant|>\n<|end|>\n"
    assert rotate_perspectives(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_dialogue(spark):
    # Made-up dialogue with sparse turn numbers, a repeated instruction and a later one.
    said = [("system", "Be kind.") if i in (0, 3) else ("system", "Be brief.") if i == 5 else (("ann", "bob")[i % 2], f"words {i}")
            for i in range(25)]
    turns = spark.createDataFrame([(1, 100 * i, role, text, "") for i, (role, text) in enumerate(said)], SCHEMA)
    got = {(r.part, r.perspective): r for r in rotate_perspectives(turns, part_turns=10, context_turns=3).collect()}
    assert set(got) == {(part, me) for part in range(3) for me in ("ann", "bob")}
    for (part, me), row in got.items():
        opening = [said[0], said[5]] + said[10 * part - 3:10 * part] if part else []
        new = said[10 * part:10 * part + 10]
        assert read_back(row) == [("assistant" if who == me else who, text, i >= len(opening) and who == me)
                                  for i, (who, text) in enumerate(opening + new)]


def test_a_long_dialogue_is_whole_unless_cut(spark):
    # Made-up dialogue of two speakers whose instructions keep changing.
    def dialogue(n):
        return spark.createDataFrame([(1, i, "system" if i % 10 == 0 else ("ann", "bob")[i % 2], f"words {i:04}", "") for i in range(n)], SCHEMA)

    whole = rotate_perspectives(dialogue(200)).collect()
    assert sorted((r.part, r.perspective) for r in whole) == [(0, "ann"), (0, "bob")]
    assert all([t[1] for t in read_back(r)] == [f"words {i:04}" for i in range(200)] for r in whole)
    cut = [sum(len(r.text) for r in rotate_perspectives(dialogue(n), part_turns=20, context_turns=2).collect()) for n in (400, 800)]
    assert cut[1] < 2.1 * cut[0]
