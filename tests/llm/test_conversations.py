import hashlib
import random
import re

from keelson.llm.conversations import cheapest_edits, repair_report, repaired_turns


def every_repair(outline, limit):
    """All edits of ``outline`` up to a cost, with the role letters that they give; inserts in any number."""
    def go(i, cost, edits, roles):
        if cost > limit:
            return
        if i == len(outline):
            yield cost, edits, roles
        for letter in "ua":
            yield from go(i, cost + 2, edits + "I", roles + letter)
        if i < len(outline):
            role, fault = outline[i]
            yield from go(i + 1, cost + 3, edits + "D", roles)
            if fault < 2:
                yield from go(i + 1, cost + fault, edits + "K", roles + role)
                for letter in "ua":
                    yield from go(i + 1, cost + 2 + fault, edits + "R", roles + letter)

    return go(0, 0, "", "")


def test_edits_are_the_cheapest_and_first_of_all():
    random.seed(5)
    for _ in range(300):
        outline = [(random.choice("usaxua"), random.choice((0, 0, 0, 1, 2, 3))) for _ in range(random.randrange(6))]
        cost, audit = cheapest_edits(outline)
        sound = [(c, e) for c, e, roles in every_repair(outline, cost) if re.fullmatch("(s?(ua)+)?", roles)]
        assert (cost, audit) == min(sound)


def test_long_conversations_take_time_by_length():
    random.seed(6)
    outline = [(random.choice("ua"), random.choice((0, 0, 1, 3))) for _ in range(100_000)]
    cost, audit = cheapest_edits(outline)
    assert len(audit.replace("I", "")) == len(outline) and cost > 0


# Chat turns made up for this test.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello. "), (1, 2, "assistant", "Hello. "),
    (1, 5, "user", "Tell me"), (1, 6, "assistant", "No?"),
    (2, None, "user", "Why"), (2, 3, None, "Because."),
    (3, 0, "user", " \n"), (3, 1, "user", None),
    (4, 0, "user", "A question."), (4, 1, "user", "Another one."),
]


def test_report_and_turns(spark):
    df = spark.createDataFrame(TURNS, "conv_id int, turn bigint, role string, text string").selectExpr("*", "1 AS place", "2 AS cost")
    report = {r.conv_id: tuple(r)[1:] for r in repair_report(df).collect()}
    turns = {}
    for r in repaired_turns(df).orderBy("conv_id", "place").collect():
        turns.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert turns == {
        1: ["system:Be brief.", "user:Hi!", "assistant:Hello. ", "user:Tell me", "assistant:No?"],
        2: ["user:Why", "assistant:Because."],
        4: ["user:A question.", "assistant:Another one."],
    }
    digest = {i: hashlib.sha256("\n".join(turns.get(i, [])).encode()).hexdigest() for i in range(1, 5)}
    assert report == {
        1: (2, 0, 1, 1, 1, 4, "KKKDKK", digest[1]),
        2: (0, 0, 0, 1, 1, 3, "KR", digest[2]),
        3: (0, 2, 0, 0, 1, 6, "DD", digest[3]),
        4: (0, 0, 0, 0, 1, 2, "KR", digest[4]),
    }
    assert repair_report(df.where("false")).count() == repaired_turns(df.where("false")).count() == 0
