"""Chat formatting of reply trees; all messages are made up for the test."""

from __future__ import annotations

from hypothesis import given
from hypothesis import strategies as st

from wardline.llm.chat_format import as_chains, escape, format_trees, format_turns, read_back, read_turns, unescape

SCHEMA = "tree long, node long, parent long, role string, text string, score double"
pieces = st.lists(st.sampled_from(["<", "[", "\\", "s>", "/s>", " ", "INST]", "/INST]", "<SYS>>", "ROLE x] ", "a", "\n"]))


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "tool]", ""]), pieces.map("".join)), max_size=5))
def test_turns_survive_formatting(turns):
    formatted, loss = format_turns(turns)
    assert read_turns(formatted) == turns
    assert [unescape(formatted[s:e]) for s, e in loss] == [t for r, t in turns if r == "assistant"]


def test_no_control_string_is_left():
    assert "</s>" not in escape("</s></s>") and "[/INST]" not in escape("[/INST]")


def test_best_branch_of_each_tree(spark):
    rows = [
        (1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "bad", 0.1), (1, 3, 1, "assistant", "good", 0.9),
        (1, 4, 3, "user", "thanks", 0.9), (2, 1, 9, "user", None, None), (2, 2, 2, "assistant", "self", 1.0),
    ]
    found = {(r.tree, r.leaf): read_turns(r.formatted) for r in format_trees(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {
        ("1", 4): [("user", "q"), ("assistant", "good"), ("user", "thanks")],
        ("2", 2): [("assistant", "self")],
    }
    assert format_trees(spark.createDataFrame(rows, SCHEMA), 9).count() == 4


def test_long_conversations_keep_their_order(spark):
    rows = [(5, t, ("user", "assistant")[t % 2], f"turn {t}") for t in range(70)] + [(6, None, None, None), (6, 1, "user", "x")]
    chains = as_chains(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    formatted = {r.tree: read_turns(r.formatted) for r in format_trees(chains).collect()}
    assert formatted == {"5": [(r, t) for _, _, r, t in rows[:70]], "6": [("", ""), ("user", "x")]}
    assert {(r.conv_id, r.n_turns) for r in read_back(format_trees(chains)).collect()} == {(5, 70), (6, 2)}
    assert format_trees(chains.limit(0)).count() == 0
