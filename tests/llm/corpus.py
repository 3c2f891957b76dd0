"""Small texts made up for the tests, and plain versions of what the operators compute."""

import random
import re
from collections import defaultdict

WORDS = "river stone market window garden letter winter engine harbour paper morning village copper signal orchard".split()


def say(made: random.Random, n: int) -> str:
    return " ".join(made.choice(WORDS) + str(made.randrange(40)) for _ in range(n))


def documents(seed: int = 1) -> list[tuple]:
    """(doc_id, text, lang, digest): near and exact copies, empty, null, blank and long texts, and a clashing column."""
    made = random.Random(seed)
    rows = [(i, say(made, made.choice([1, 3, 20, 80])), "en", "x") for i in range(40)]
    long = say(made, 30_000)
    rows += [(100, None, None, None), (101, "", "en", "x"), (102, " \n\t", "en", None), (103, long, "en", "x"), (104, long.upper(), "de", "x")]
    base = say(made, 200).split()
    for i in range(25):
        own = list(base)
        for _ in range(made.randrange(12)):
            own[made.randrange(len(own))] = f"new{made.randrange(10**6)}"
        rows.append((200 + i, " ".join(own), "en", "x"))
    return rows


SCHEMA = "doc_id bigint, text string, lang string, digest string"


def linked(rows: list[tuple], size: int, percent: int) -> dict[int, tuple[int, int]]:
    """Every pair compared: doc_id -> (shingles, least doc_id linked to it)."""
    sets = {}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^ \t\n\v\f\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    near = defaultdict(set)
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                near[a].add(b)
                near[b].add(a)
    names: dict[int, int] = {}
    for start in sorted(sets):
        todo = [start] if start not in names else []
        while todo:
            x = todo.pop()
            if x not in names:
                names[x] = start
                todo += near[x]
    return {i: (len(s), names[i]) for i, s in sets.items()}
