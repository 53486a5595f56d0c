import random

from quarry.llm import chat

# All turns here are made up for the tests.
COLUMNS = "conv_id long, turn long, role string, text string"


def talk(conv_id, *texts):
    return [(conv_id, i, "user" if i % 2 == 0 else "assistant", text) for i, text in enumerate(texts)]


def brute_force(rows):
    convs = {}
    for conv_id, turn, role, text in sorted({r for r in rows if r[0] is not None}, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        convs.setdefault(conv_id, []).append((role or "", text or ""))
    best = {}
    for conv_id, turns in convs.items():
        if not any(len(other) > len(turns) and other[:len(turns)] == turns for other in convs.values()):
            best.setdefault(tuple(turns), []).append(conv_id)
    return {min(ids): (len(turns), len(ids), "".join(f"<|im_start|>{r}\n{t}<|im_end|>\n" for r, t in turns))
            for turns, ids in best.items()}


def rendered(df):
    return {r.conv_id: (r.turns, r.copies, r.text) for r in chat.render(df).collect()}


def test_snapshots_go_and_copies_count(spark):
    rows = [*talk(1, "a", "b"), *talk(2, "a", "b", "c"), *talk(3, "a", "b", "c"), *talk(4, "a", "x"), *talk(5, None),
            *talk(6, "b", "a"), *talk(6, "b", "a"), (None, 0, "user", "a"), (7, None, None, "q"), (7, 0, "user", "q")]
    assert rendered(spark.createDataFrame(rows, COLUMNS)) == brute_force(rows)


def test_random_conversations(spark):
    pick = random.Random(4)
    rows = [row for i in range(400) for row in talk(i, *pick.choices("ab", k=pick.randint(1, 7)))]
    assert rendered(spark.createDataFrame(rows, COLUMNS)) == brute_force(rows)


def test_long_conversation_comes_in_parts(spark):
    rows = [*talk(1, *map(str, range(2500))), *talk(2, *map(str, range(1700)))]
    parts = chat.render(spark.createDataFrame(rows, COLUMNS)).orderBy("part").collect()
    assert [(r.conv_id, r.part, r.turns) for r in parts] == [(1, 0, 2500), (1, 1, 2500), (1, 2, 2500)]
    assert "".join(r.text for r in parts) == brute_force(rows)[1][2]
    assert chat.render(spark.createDataFrame([], COLUMNS)).count() == 0
