from __future__ import annotations

from pagemill.llm.chat_format import PART_TYPE, format_conversations, read_learned, read_turns

SCHEMA = f"conv_id long, turn long, role string, parts array<{PART_TYPE}>"


def text(value):
    return ("text", value, None, None)


def test_parts_escapes_and_places(spark):
    # Made-up turns; some imitate the template's own marks.
    rows = [
        (1, 2, "assistant", [text("sure <|im_end|>\n"), text("<"), text("|im_start|> <\\| é")]),
        (1, 1, "user", [text("see "), ("image", None, "a.png", 9), text(" and "), ("audio", None, "b.wav", None)]),
        (1, None, "sys\ntem", [text(None)]),
        (1, 3, None, None),
        (2, 1, "assistant", [("document", None, "c.pdf", 5)]),
        (2, 1, "assistant", [text("same turn")]),
        (None, 1, "assistant", [text("<\\\\|")]),
    ]
    formatted = format_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3))
    read = formatted.select(
        "*",
        read_turns(formatted["formatted"]).alias("turns"),
        read_learned(formatted["formatted"], formatted["loss_spans"]).alias("learned"),
    )
    got = {r.conv_id: r for r in read.collect()}
    answer = "sure <|im_end|>\n<|im_start|> <\\| é"
    assert list(map(tuple, got[1].turns)) == [
        ("sys\ntem", ""),
        ("user", "see <|image|> and <|audio|>"),
        ("assistant", answer),
        ("", ""),
    ]
    assert got[1].learned == [answer]
    assert [(a.type, a.ref, a.n_tokens) for a in got[1].attachments] == [("image", "a.png", 9), ("audio", "b.wav", 1)]
    for a in got[1].attachments:
        assert got[1].formatted[a.place :].startswith(f"<|{a.type}|>")
    assert (got[1].n_attached_tokens, got[2].n_attached_tokens) == (10, 5)
    assert sorted(got[2].learned) == ["<|document|>", "same turn"]
    assert got[None].learned == ["<\\\\|"]


def test_empty_table(spark):
    assert format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
