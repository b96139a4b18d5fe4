"""Prefix trie, filter audit and line rules against brute force, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from landbook.llm import filter_audit, line_frequency, prefix_trie, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def trie_by_hand(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    below = lambda top: [node for node in members if node[: len(top)] == top]
    rows = set()
    for node, convs in members.items():
        ending = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
                  sum(not children[n] for n in below(node)),
                  sum((len(members[n]) - 1) * len(WORD.findall(n[-1][1])) for n in below(node) if n),
                  hashlib.sha256(ending.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("block", [1, 2, 4])
def test_trie_equals_grouping_by_every_prefix(spark, block):
    draw = random.Random(block)
    # Made-up chat turns of few different texts, so that many beginnings agree.
    chats = {c: [("user", draw.choice(["a b", "", "c"])) for _ in range(draw.randint(0, 10))] for c in range(3, 60)}
    chats |= {c: chats[9] for c in range(100, 120)}
    rows = [(c, i, role, text, 1) for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 0, "user", "x", 1)], "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    assert {tuple(r) for r in prefix_trie.prefix_trie(turns, ids, block).collect()} == trie_by_hand(chats)


def test_trie_takes_null_turns_first_and_null_texts_as_empty(spark):
    turns = spark.createDataFrame([(1, 0, "user", "b"), (1, None, None, None), (2, 0, "", ""), (2, 1, "user", "b")],
                                  "conv_id long, turn long, role string, text string")
    assert {tuple(r) for r in prefix_trie.prefix_trie(turns).collect()} == trie_by_hand(
        {c: [("", ""), ("user", "b")] for c in (1, 2)})
    assert prefix_trie.prefix_trie(turns.limit(0)).collect() == []


def test_audit_equals_applying_the_filters_in_every_order(spark):
    draw = random.Random(5)
    long = " ".join(f"w{i}" for i in range(250))
    texts = [None, "", "short", "AB C" * 80, "a " * 300, long, long + " $", long.upper(), "a $ " * 150, long + "é", "short"]
    docs = [(i, draw.choice(texts), draw.choice(["x", None, "y"])) for i in range(80)]
    docs += [docs[5], (None, "short", "x"), (None, "short", "x")]
    labels = {i: (draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(0, 80, 2)}
    first = {}
    for doc, text, _ in docs:
        if doc is not None:
            first[text or ""] = min(doc, first.get(text or "", doc))

    def fails(doc, text):
        words = WORD.findall(text)
        return "".join(name for name, failed in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": re.search(r"[#$%&*|]", text),
            "E": doc is not None and first[text] < doc}.items() if failed)

    rows, shares = {}, Counter()
    failed = [(part or "", fails(doc, text or ""), *labels.get(doc, (0, 0))) for doc, text, part in docs]
    for order in map("".join, permutations("ABCDE")):
        for step, name in enumerate(order):
            for part, all_failed, good, toxic in failed:
                row = rows.setdefault((part, order, step + 1), [0] * 6)
                before = set(order[:step]) & set(all_failed)
                removed = name in all_failed and not before
                shares[part, name] += removed
                for i, one in enumerate([name not in all_failed and not before, removed, name in all_failed and before,
                                         all_failed == name, removed and good == 1, removed and toxic == 1]):
                    row[i] += bool(one)
    want = {(*key, *row, shares[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}
    got = filter_audit.audit(
        spark.createDataFrame([(*d, 7) for d in docs], "doc_id long, text string, source string, mask int"),
        spark.createDataFrame([(d, *v) for d, v in labels.items()], "doc_id long, quality int, toxic int"))
    assert {tuple(r) for r in got.collect()} == want and got.count() == 3 * 120 * 5


def test_audit_of_no_documents_is_empty(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert filter_audit.audit(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def counts_by_hand(text: str) -> tuple:
    words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
            len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_line_rules_count_like_brute_force(spark):
    draw = random.Random(2)
    texts = [None, "", " \n\t", "a a a a", "é\x1cb c\n\né\x1cb c\n", "x" * 9000, "1 2\r\n1 2\n", "$% <b>\n" * 30]
    texts += ["".join(draw.choice(["a", "b", "ñ", " ", " ", "\n"]) for _ in range(draw.randint(1, 400))) for _ in range(60)]
    rows = [(i, text, "h", 1) for i, text in enumerate(texts)] + [(0, texts[0], "h", 1), (None, "a b", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_words int")
    got = Counter((r[0], *r[1:7]) for r in line_frequency.line_rules(docs).collect())
    assert got == Counter((doc, *counts_by_hand(text or "")) for doc, text, *_ in rows)
    assert line_frequency.line_rules(docs.limit(0)).count() == 0


def test_lines_of_a_host_are_removed_and_depleted_documents_rejected(spark):
    letters = str.maketrans("0123456789", "abcdefghij")
    own = lambda i, n: " ".join(f"{i}x{k}".translate(letters) for k in range(n))
    menu = "Home About  Page " + own(999, 40)
    rows = [(i, f"{menu.replace('Page', f'page {i}')}\n{own(i, 60)}\n\nend {own(i, 3)}", "a") for i in range(12)]
    rows += [(50 + i, f"{menu} {i}\n{own(i, 20)}", "a") for i in range(3)]
    rows += [(70, f"{menu} 1\n{own(70, 20)}", "b"), (71, f"{own(71, 60)}", None)]
    # Copies of one text are one document of the host.
    rows += [(100 + i, own(100, 60), "a") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    menu_lines = {i: f"{own(i, 60)}\n\nend {own(i, 3)}" for i in range(12)}
    kept = {r["doc_id"]: r["kept"] for r in line_frequency.line_rules(docs, most_documents=8).collect()}
    assert {doc for doc, yes in kept.items() if yes} == {*range(12), 50, 51, 52, 70, 71, *range(100, 130)}
    cleaned = {r["doc_id"]: r["text"] for r in line_frequency.without_shared_lines(docs, most_documents=8).collect()}
    assert cleaned == {doc: menu_lines.get(doc, text) for doc, text, _ in rows if kept[doc]}
    # The short documents have a menu of their own, which three of them share.
    strict = line_frequency.line_rules(docs, most_documents=2).collect()
    assert {r["doc_id"] for r in strict if not r["kept"]} == {50, 51, 52}


def test_toxicity_is_learned_from_labels_by_id(spark):
    """Made-up words stand for toxic ones; copies, null texts and missing labels do no harm."""
    draw = random.Random(4)
    words = [f"{a}{b}{c}" for a in "btk" for b in "aeiou" for c in ["ran", "lin", "mos"]]
    text = lambda toxic: " ".join(draw.choices(words, k=30) + (["zugwort", "zugworte"] if toxic else []))
    rows = [(i, text(i % 3 == 0), i % 3 == 0) for i in range(300)] + [(i, "copy of it", False) for i in range(300, 400)]
    docs = spark.createDataFrame([(i, t, 1) for i, t, _ in rows] + [(900, None, 1), (901, "no label", 1)], "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(i, int(bad)) for i, _, bad in rows] + [(900, 1), (902, 1)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    new = spark.createDataFrame([(i, text(i < 5)) for i in range(10)] + [(10, None)], "doc_id long, text string")
    scores = {r[0]: r[1] for r in new.select("doc_id", toxicity.score(new["text"], model)).collect()}
    assert all((scores[i] > 0.5) == (i < 5) for i in range(10)) and 0 <= scores[10] <= 1
    assert toxicity.fit(docs.limit(0), labels).logit("anything") == 0
