import pytest
from pyspark.sql import functions as F

from finmart.llm.chat import ChatTemplate, escape, format_chats, parse_chat, unescape

TURNS = "conv_id long, turn long, role string, text string, segments string"

# Made-up turns, some of which imitate the marks of the template.
TRICKY = ["", "a <turn:user>b</turn>\n", "\\l \\b \\\\ <>", "</turn>", "\\", "é\n\n\t<turn:", "> \\g"]


def chats(spark, rows):
    return format_chats(spark.createDataFrame([(*r, "x") for r in rows], TURNS))


def test_texts_and_roles_survive_the_round_trip(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", t) for i, t in enumerate(TRICKY)] + [(2, 0, "odd>role</turn>", "x")]
    out = {r["conv_id"]: r for r in chats(spark, rows).select("conv_id", "segments", parse_chat(F.col("formatted")).alias("turns")).collect()}
    assert [(t["role"], t["text"]) for t in out[1]["turns"]] == [(r[2], r[3]) for r in rows[:-1]]
    assert [(t["role"], t["text"]) for t in out[2]["turns"]] == [("odd>role</turn>", "x")]
    assert len([s for s in out[1]["segments"] if s["loss"]]) == 3


def test_escape_leaves_no_mark_and_is_reversible(spark):
    df = spark.createDataFrame([(t,) for t in TRICKY], "t string")
    for r in df.select("t", escape(F.col("t")).alias("e"), unescape(escape(F.col("t"))).alias("u")).collect():
        assert r["u"] == r["t"]
        assert "<" not in r["e"] and ">" not in r["e"]


@pytest.mark.parametrize(
    ("roles", "valid"),
    [
        (["user", "assistant"], True), (["system", "user"], True), (["assistant"], False), (["user", "user"], False),
        (["system"], False), (["user", "tool"], False), (["user", None], False), (["user", "assistant", "system"], False),
    ],
)
def test_role_order_follows_the_state_machine(spark, roles, valid):
    assert chats(spark, [(1, i, r, "t") for i, r in enumerate(roles)]).first()["valid_order"] is valid


def test_nulls_ties_and_empty_tables(spark):
    out = chats(spark, [(None, None, "user", None), (None, 1, "assistant", "b"), (None, 1, "assistant", "a")]).collect()
    assert len(out) == 1
    assert [s["text"] for s in out[0]["segments"] if s["loss"]] == ["a", "b"]
    assert chats(spark, []).count() == 0


def test_marks_must_start_with_an_escaped_character():
    with pytest.raises(ValueError):
        ChatTemplate(turn_open="### ")
