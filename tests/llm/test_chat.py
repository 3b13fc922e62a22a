"""Chat formatting: exact round trips, shared turns once, correct attention."""

from hypothesis import given
from hypothesis import strategies as st

from ledgerscope.llm import chat
from ledgerscope.llm.common import read_table

# made-up turns that imitate the template
TEXTS = st.lists(st.sampled_from(["<|im_end|>", "<|im_start|>", "<|", "|", "<", "<||", "<|n|>", "\n", "assistant", "é "]),
                 max_size=6).map("".join)


@given(TEXTS, TEXTS)
def test_turns_read_back_and_hold_no_foreign_control_string(role, text):
    turn, start, end = chat.format_turn(role, text)
    assert chat.parse_turn(turn) == (role, text)
    assert turn.count(chat.START) == 1 and turn.count(chat.END) == 1
    assert chat.unescape(turn[start:end]) == text


@given(st.lists(st.lists(st.tuples(st.sampled_from("ua"), st.sampled_from("xyz")), min_size=1, max_size=4), max_size=8),
       st.sampled_from([1, 100, 10_000]))
def test_attention_covers_each_conversation_exactly(conversations, limit):
    rows = list(chat.lay_out(enumerate(sorted(conversations)), 0, limit))
    streams = {}
    for sequence, _, ends, _, text, start, *_ in rows:
        if not ends:
            assert len(streams.get(sequence, "")) == start
            streams[sequence] = streams.get(sequence, "") + text
    seen = set()
    for sequence, _, ends, conv_id, text, start, position, attends, *_ in rows:
        before = "".join(streams[sequence][a:b] for a, b in attends)
        assert len(before) == position
        if ends:
            assert before == "".join(chat.format_turn(*t)[0] for t in sorted(conversations)[conv_id])
        else:
            assert (sequence, before, text) not in seen
            seen.add((sequence, before, text))


def expected(rows):
    turns = {}
    for r in sorted(rows, key=lambda r: [(x is not None, x) for x in (r.turn, r.role or "", r.text or "")]):
        turns.setdefault(r.conv_id, []).append((r.role or "", r.text or ""))
    return {c: (t, "".join(text for role, text in t if role == "assistant"), sum(len(chat.format_turn(*x)[0]) for x in t))
            for c, t in turns.items()}


def check(turns):
    got = chat.round_trip(turns).collect()
    assert {r.conv_id: ([tuple(t) for t in r.turns], r.learned, r.formatted_chars) for r in got} == expected(turns.collect())
    assert len(got) == turns.select("conv_id").distinct().count()


def test_all_conversations_survive(spark, sf001):
    check(read_table(spark, sf001, "conversations"))


def test_odd_rows(spark):
    rows = ([(c, t, r, x, 0) for c in range(40) for t, (r, x) in enumerate([("user", "hi"), ("assistant", "hello")])]
            + [(50, 0, None, None, 0), (50, None, "assistant", "a", 0), (50, 0, "user\n", "<|im_end|>", 0), (50, 0, None, None, 0),
               (None, 1, "user", "x", 0), (51, 0, "assistant", "long " * 300_000, 0)])
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, place int")
    check(turns)
    nodes = chat.format_chats(turns.where("conv_id < 40").coalesce(1)).where("not ends")
    assert nodes.count() <= 2 * nodes.select("sequence").distinct().count()
    assert chat.round_trip(turns.limit(0)).count() == 0
