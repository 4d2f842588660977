"""Conversation repair against a search over all edits, on rows made up for the tests."""

import hashlib
import random
import re

from wordloom.llm import conversation_repair as cr
from wordloom.llm import queries

SCHEMA = "conv_id long, turn long, role string, text string, cost string, place long"


def least_of_all(roles, faults):
    """Cost and audit of the best of all edits, by trying them."""
    found = [(4 * len(roles), "D" * len(roles))]

    def go(row, out, cost, audit, inserted):
        if cost > found[0][0]:
            return
        if row == len(roles) and re.fullmatch("(s?(ua)+)?", out):
            found[0] = min(found[0], (cost, audit))
        if inserted < 2:
            for role in "ua":
                go(row, out + role, cost + 3, audit + "I", inserted + 1)
        if row < len(roles):
            go(row + 1, out, cost + 4, audit + "D", 0)
            if faults[row] not in "bd":
                extra = 3 if faults[row] == "t" else 0
                go(row + 1, out + roles[row], cost + extra, audit + "K", 0)
                for role in "ua":
                    go(row + 1, out + role, cost + extra + 3, audit + "R", 0)

    go(0, "", 0, "", 0)
    return found[0]


def test_edits_are_the_cheapest_and_first_in_order():
    rng = random.Random(1)
    for _ in range(150):
        n = rng.randrange(5)
        roles, faults = ("".join(rng.choices(letters, k=n)) for letters in ("suaua?", "bdt...."))
        expected = least_of_all(roles, faults)
        assert all(cr.cheapest_edits(roles, faults, chunk) == expected for chunk in (512, 2, 1)), (roles, faults)


def test_long_conversations_do_not_depend_on_their_chunks():
    rng = random.Random(2)
    roles, faults = ("".join(rng.choices(letters, k=700)) for letters in ("suaua?", "bdt...."))
    assert cr.cheapest_edits(roles, faults, 3) == cr.cheapest_edits(roles, faults, 64) == cr.cheapest_edits(roles, faults, 1_000)


def digest(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_faults_audits_and_digests(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Yes."),
        (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 3, "user", "no end \n"), (2, 5, "assistant", "\t\r\n \x0b\x0c"),
        (3, None, None, None), (3, None, "assistant", "A."), (3, 4, "tool", "B!"),
        (None, 7, "user", "alone."),
        (5, 0, "user", "x" * 300_000 + "."), (5, 1, "assistant", "Ünï.\xa0"),
    ]
    messages = spark.createDataFrame([(*r, "x", -1) for r in rows], SCHEMA)
    wanted = messages.select("conv_id").unionByName(spark.createDataFrame([(9,)], "conv_id long"))
    found = {r.conv_id: tuple(r)[1:] for r in queries.repaired_conversations(messages, wanted).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hi?", "assistant:Yes.")),
        2: (3, 1, 1, 1, 2, 14, "KDRD", digest("user:One.", "assistant:no end \n")),
        3: (0, 1, 0, 0, 2, 10, "DRR", digest("user:A.", "assistant:B!")),
        None: (0, 0, 0, 0, 0, 3, "KI", digest("user:alone.", "assistant:")),
        5: (0, 0, 0, 1, 0, 3, "KK", digest("user:" + "x" * 300_000 + ".", "assistant:Ünï.\xa0")),
        9: (0, 0, 0, 0, 0, 0, "", digest()),
    }


def test_no_messages(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert queries.repaired_conversations(none, none).count() == 0
    assert cr.cheapest_edits("", "") == (0, "")
