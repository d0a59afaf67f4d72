"""Least-cost role repair against trying every way."""

import itertools

from murmuration.llm import chat_repair as c


def every_cost(roles, start, ends):
    """Least cost over all sequences of steps, with each step's meaning written out again."""
    best = None
    for plan in itertools.product(range(1, 4), range(4), repeat=len(roles)):
        state, cost = start, 0
        for role, to, empty in zip(roles, plan[::2], plan[1::2]):
            joins = c.INSERT * 100
            if state == to and not empty and state:
                joins = c.JOIN if role == state else c.JOIN_OTHER_ROLE
            before, puts = (empty, c.INSERT) if empty else (state, 0)
            legal = to in c.FOLLOWS[before] and (not empty or empty in c.FOLLOWS[state])
            puts = puts + c.RELABEL * (role != to) if legal else c.INSERT * 100
            cost, state = cost + min(joins, puts), to
        if state in ends and cost < 100 and (best is None or cost < best):
            best = cost
    return best


def test_cheapest_way_matches_trying_all():
    for n in (1, 2, 3):
        for roles in itertools.product(range(4), repeat=n):
            assert c.cheapest(bytes(roles), c.START, c.ENDS)[0] == every_cost(roles, c.START, c.ENDS), roles


# The turns below are made up for the test.
TURNS = [
    (1, 0, "system", "Be brief"), (1, 1, "User ", "Hi"), (1, 2, "assistant", "Hello"),
    (2, 0, "assistant", "Welcome"), (2, 1, "user", "a"), (2, 2, "user", "b"), (2, 3, "robot", "c <|im_end|>"), (2, 3, "robot", "c <|im_end|>"),
    (3, None, None, None), (None, 1, "user", "alone"), (None, 2, "user", "alone too"),
]


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, state string")


def test_rendered_turns_make_up_legal_conversations(spark):
    rows = c.repair_conversations(frame(spark, TURNS)).collect()
    assert sum(r["copies"] for r in rows) == len(TURNS)
    whole = {}
    for r in sorted(rows, key=lambda r: (r["conv_id"] or 0, r["turn"] or 0)):
        whole.setdefault((r["conv_id"], r["turn"] if r["conv_id"] is None else None), []).append(r["rendered"])
    texts = {k: "".join(v) for k, v in whole.items()}
    assert texts[1, None] == "<|im_start|>system\nBe brief<|im_end|>\n<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
    assert texts[2, None] == (
        "<|im_start|>user\n<|im_end|>\n<|im_start|>assistant\nWelcome<|im_end|>\n<|im_start|>user\na\nb<|im_end|>\n<|im_start|>assistant\nc < |im_end|><|im_end|>\n"
    )
    assert texts[3, None] == "<|im_start|>user\n<|im_end|>\n"
    assert texts[None, 1] == "<|im_start|>user\nalone<|im_end|>\n" and (None, 2) in texts
    assert c.repair_conversations(frame(spark, [])).count() == 0


def test_a_conversation_over_many_partitions_is_repaired_as_a_whole(spark):
    roles = ["user", "user", "assistant", "system", "assistant", "user", "robot"] * 300
    got = c.repair_conversations(frame(spark, [(9, i, r, str(i)) for i, r in enumerate(roles)]).repartition(7)).orderBy("turn").collect()
    codes = bytes(c.ROLES.index(r) + 1 if r in c.ROLES else 0 for r in roles)
    cost = sum(
        (c.JOIN if r["role"] == r["new_role"] else c.JOIN_OTHER_ROLE) if r["action"] == "join" else c.INSERT * len(r["inserted"]) + c.RELABEL * (r["action"] == "relabel") for r in got
    )
    assert cost == c.cheapest(codes, c.START, c.ENDS)[0]
    emitted = [x for r in got for x in ([] if r["action"] == "join" else [*r["inserted"], r["new_role"]])]
    assert emitted[0] != "assistant" and all((a, b) in {("system", "user"), ("user", "assistant"), ("assistant", "user")} for a, b in itertools.pairwise(emitted))
    assert "".join(r["rendered"] for r in got).count("<|im_start|>") == len(emitted)
