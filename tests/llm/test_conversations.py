"""Conversation repair against a search over all edits. All turns are made up for the tests."""

import hashlib
import itertools
import random
import re
from collections import defaultdict

from kinsight.llm.conversations import edited_turns, repair_reports

SCHEMA = "conv_id long, turn long, role string, text string, step int"
LEGAL = re.compile(r"(s?(ua)+)?")


def sort_key(row):
    return (row[1] is not None, row[1] or 0, row[2] or " ", row[3] or " ")


def plain_report(rows):
    """The cheapest repair, found by trying every sequence of edits."""
    turns = [(t, r if r is not None else " ", x if x is not None else " ") for _, t, r, x, _ in sorted(rows, key=sort_key)]
    seen, faults = set(), []
    for _, role, text in turns:
        bare = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    best = None
    todo = [(0, "", ())]
    while todo:  # all partial repairs, whatever they cost
        at, audit, kept = todo.pop()
        cost = sum({"D": 4, "I": 3, "R": 3, "K": 0}[e] for e in audit)
        cost += sum(3 for e, f in zip(audit.replace("I", ""), faults) if e != "D" and f == "truncated")
        if best and cost > best[0]:
            continue
        if at == len(turns) and LEGAL.fullmatch("".join(r[:1] for r, _ in kept)):
            best = min(best or (cost, audit, kept), (cost, audit, kept))
        if audit.count("I") < 4:
            todo += [(at, audit + "I", (*kept, (r, ""))) for r in ("user", "assistant")]
        if at < len(turns):
            _, role, text = turns[at]
            todo.append((at + 1, audit + "D", kept))
            if faults[at] not in ("blank", "duplicate"):
                todo.append((at + 1, audit + "K", (*kept, (role, text))))
                todo += [(at + 1, audit + "R", (*kept, (r, text))) for r in ("user", "assistant")]
    cost, audit, kept = best
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns))
    text = "\n".join(f"{r}:{x}" for r, x in kept)
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit,
            hashlib.sha256(text.encode()).hexdigest())


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(4)
    roles = ["user", "assistant", "system", "tool", "user", "assistant", None, "uncle"]
    texts = ["Yes.", "No!", "cut off", "", " \n", None, "Why? ", "é ß."]
    rows = []
    for conversation in range(60):
        for _ in range(rng.randint(1, 5)):
            rows.append((conversation, rng.choice([None, 0, 1, 2, 3, 4, 7]), rng.choice(roles), rng.choice(texts), 9))
    by_conversation = defaultdict(list)
    for row in rows:
        by_conversation[row[0]].append(row)
    got = {r.conv_id: tuple(r)[1:] for r in repair_reports(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {c: plain_report(found) for c, found in by_conversation.items()}


def test_long_conversation_over_many_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        rows = [(1, t, ("user", "assistant")[t % 2], f"Turn {t}.", 0) for t in range(500) if t != 100]
        rows += [(None, 0, "system", "Be brief.", 0), (None, 1, "user", "Hello.", 0)]
        df = spark.createDataFrame(rows, SCHEMA)
        reports = {r.conv_id: r for r in repair_reports(df).collect()}
        turns = edited_turns(df).where("conv_id = 1 and edit != 'D'").orderBy("step").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert reports[1].gaps == 1 and reports[1].illegal == 1 and reports[1].cost == 3
    assert reports[None].audit == "KKI"
    assert [t.role for t in turns] == ["user", "assistant"] * (len(turns) // 2)
    lines = "\n".join(f"{t.role}:{t.text}" for t in turns)
    assert hashlib.sha256(lines.encode()).hexdigest() == reports[1].repaired_sha256


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repair_reports(empty).count() == 0 and edited_turns(empty).count() == 0
