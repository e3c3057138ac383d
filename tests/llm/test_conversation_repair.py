"""Conversation repair against trying every list of edits; all conversations are made up and damaged on purpose."""

import hashlib
import itertools
import random
import re

from touchline.llm.conversation_repair import plan_repairs, repair_conversations, text_digests


def outcome(signature, audit):
    """Cost of an audit for a signature, or None if it does not fit or gives no regular order of roles."""
    roles, cost, at = "", 0, 0
    for edit in audit:
        expected = "a" if roles[-1:] == "u" else "u"
        if edit == "I":
            roles, cost = roles + expected, cost + 3
            continue
        if at == len(signature):
            return None
        letter, at = signature[at], at + 1
        if edit == "D":
            cost += 4
        elif letter == "d" or edit == "K" and letter == "x":
            return None
        else:
            roles += letter.lower() if edit == "K" else expected
            cost += (3 if edit == "R" else 0) + (3 if letter.isupper() else 0)
    return cost if at == len(signature) and re.fullmatch("(s?(ua)+)?", roles) else None


def test_plans_equal_brute_force(spark):
    signatures = ["".join(s) for n in range(4) for s in itertools.product("sudxUA", repeat=n)] + ["auau", "uuaa", "ssua", "aAuU"]
    audits = ["".join(a) for n in range(7) for a in itertools.product("DIKR", repeat=n)]
    plans = {r.signature: r for r in plan_repairs(spark.createDataFrame([(s,) for s in signatures], "signature string")).collect()}
    assert set(plans) == set(signatures)
    for signature in random.Random(3).sample(signatures, 60) + signatures[-4:]:
        best = min((cost, audit) for audit in audits if (cost := outcome(signature, audit)) is not None)
        assert (plans[signature].cost, plans[signature].audit) == best, signature


def test_report_and_rows(spark):
    rows = [(1, 0, "system", "Rules."), (1, 1, "user", "Hi!"), (1, 4, "assistant", "Hello"), (1, 4, "user", "Hi!"),
            (2, None, "assistant", "Yes."), (2, 3, None, None), (3, 0, "user", " \t"), (None, 7, "user", "Who?"),
            (None, 8, "assistant", "Me.")]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, conv string")
    report, repaired = repair_conversations(table)
    got = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    assert got == {1: (2, 0, 1, 1, 0, 7, "KKKD"), 2: (0, 1, 0, 0, 1, 7, "IKD"), 3: (0, 1, 0, 0, 0, 4, "D"), None: (0, 0, 0, 0, 0, 0, "KK")}
    texts = {r.conv_id: r.repaired_sha256 for r in text_digests(repaired).collect()}
    want = {1: "system:Rules.\nuser:Hi!\nassistant:Hello", 2: "user:\nassistant:Yes.", None: "user:Who?\nassistant:Me."}
    assert texts == {k: hashlib.sha256(v.encode()).hexdigest() for k, v in want.items()}
    report, repaired = repair_conversations(table.limit(0))
    assert report.count() == 0 and text_digests(repaired).count() == 0
