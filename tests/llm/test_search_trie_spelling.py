"""Benchmark search, conversation trie and spelling variants against plain computations, on small rows made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from opsight.llm import conversation_trie as trie
from opsight.llm import decontamination, spelling

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


# --------------------------------------------------------------------------- benchmark search

QUESTION = "Which of the Élan towers was built first, and who paid for its 3 bells in 1874?"
ITEMS = [("q1", QUESTION), ("q2", "short one"), ("q3", "one"), ("q4", None), ("q5", " .,; "), (None, "lost item"), ("q6", QUESTION + " Nobody knows."), ("q2", "second text of an item with more than ten words in it, really"), ("q7", "a b c d e f g h i j")]
DOCS = [
    None, "", "clean text", "one", "ONE, two", "short... ONE", "shortone", QUESTION, QUESTION.upper().replace("É", "É"), "x " * 3000 + QUESTION.replace(" ", " -- ") + " y" * 3000,
    QUESTION[:40] + " gap " + QUESTION[40:], "a b c d e f g h i", "a b c d e f g h i j j", "é" * 5000, "lost item", QUESTION + QUESTION, "z a b c d e f g h i j",
]


def _expected_hits(text, items, window=10):
    words, strings = _words(text), defaultdict(set)
    for item, own in items:
        own = _words(own) if item is not None else []
        for i in range(max(len(own) - window, 0) + 1 if own else 0):
            strings[tuple(own[i : i + window])].add(item)
    hit, found = set(), set()
    for size in {len(s) for s in strings}:
        for i in range(len(words) - size + 1):
            if owners := strings.get(tuple(words[i : i + size])):
                hit |= set(range(i, i + size))
                found |= owners
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("part_bytes", [decontamination.PART_BYTES, 100])
def test_benchmark_items_are_found_where_they_stand(spark, part_bytes):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(DOCS)], "doc_id long, text string, items string, marks int").repartition(3)
    items = spark.createDataFrame([(*i, "x") for i in ITEMS], "item_id string, text string, doc_id string")
    got = {r.doc_id: r for r in decontamination.benchmark_hits(docs, items, part_bytes=part_bytes).collect()}
    assert {i: (r.n_words, r.n_hit, r["items"]) for i, r in got.items()} == {i: _expected_hits(t, ITEMS) for i, t in enumerate(DOCS)}
    for i, r in got.items():  # the passages named hold exactly the words counted
        assert sum(len(_words(DOCS[i][s.start : s.end])) for s in r.spans) == r.n_hit
        assert all(_words(DOCS[i][s.start]) and _words(DOCS[i][s.end - 1]) for s in r.spans)


def test_random_texts_are_searched_without_a_miss(spark):
    draw = random.Random(1)
    items = [(f"i{n}", " ".join(draw.choices("abc", k=draw.randint(1, 14)))) for n in range(60)]
    texts = [" ".join(draw.choices("abcd", k=draw.randint(0, 400))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = decontamination.benchmark_hits(docs, spark.createDataFrame(items, "item_id string, text string"), window=7).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == {i: _expected_hits(t, items, 7) for i, t in enumerate(texts)}


def test_empty_tables_have_no_hits(spark):
    none, some = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some text")], "item_id long, text string")
    assert decontamination.benchmark_hits(none, items).count() == 0
    assert [(r.n_words, r.n_hit, r["items"], r.spans) for r in decontamination.benchmark_hits(some, items.limit(0)).collect()] == [(2, 0, [], [])]


# --------------------------------------------------------------------------- conversation trie


def _expected_nodes(conversations):
    """Every node from plain prefixes; conversations are {id: [(role, text), ...]}."""
    members, children = defaultdict(list), defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))
    leaves, saved = Counter(), Counter()
    for node, own in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(own) - 1) * len(node[-1][1].encode()) if node else 0
    return {
        (min(own), len(node)): (
            min(members[node[:-1]]) if node else None, len(own), len(children[node]), leaves[node], saved[node],
            hashlib.sha256(",".join(map(str, sorted(c for c in own if len(conversations[c]) == len(node)))).encode()).hexdigest(),
        )
        for node, own in members.items()
    }


def _nodes(spark, conversations):
    rows = [(c, d, role, text, "x") for c, turns in conversations.items() for d, (role, text) in enumerate(turns)]
    turns = trie.turn_sequences(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns string"))
    silent = spark.createDataFrame([(c,) for c, t in conversations.items() if not t], "conv_id long").selectExpr("conv_id", "array() turns")
    got = trie.digest_of_ends(trie.conversation_trie(turns.unionByName(silent.withColumn("turns", silent.turns.cast(turns.schema["turns"].dataType)))))
    return {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in got.collect()}


def test_nodes_are_those_of_all_prefixes(spark):
    draw = random.Random(2)
    made = {c: [(draw.choice(["user", ""]), draw.choice(["", "a", "é", "bb"])) for _ in range(draw.choice([0, 1, 2, 3, 5]))] for c in range(300)}
    made |= {c: [("user", "same")] * 3 for c in range(300, 420)}  # copies reach over several tasks
    made |= {c: [("user", "long")] * n for c, n in ((500, 40), (501, 33), (502, 40), (503, 17), (504, 16), (505, 15))}
    assert _nodes(spark, made) == _expected_nodes(made)


def test_turns_are_put_in_order_and_nulls_are_empty(spark):
    rows = [(1, 1, "user", "b"), (1, None, None, "a"), (2, 0, "", "a"), (2, 5, "user", "b"), (None, 0, "user", "x"), (3, 0, "", "a"), (3, 0, "", None)]
    sequences = trie.turn_sequences(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {r.conv_id: [(t.a, t.b, t.bytes) for t in r.turns] for r in sequences.collect()}
    assert found[1] == found[2] and {t[2] for t in found[3]} == {0, 1} and set(found) == {1, 2, 3}
    assert trie.digest_of_ends(trie.conversation_trie(sequences.limit(0))).count() == 0


# --------------------------------------------------------------------------- spelling variants


def _expected_forms(words, min_chars, min_count):
    counts = {w: n for w, n in Counter(w for w in words if w is not None).items() if len(w) >= min_chars and n >= min_count}

    def one_edit(a, b):
        a, b = sorted((a, b), key=len)
        same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
        return a != b and (a[same + 1 :] == b[same + 1 :] if len(a) == len(b) else a[same:] == b[same + 1 :])

    near = {w: [o for o in counts if abs(len(o) - len(w)) < 2 and one_edit(w, o)] for w in counts}
    best = {w: min(o, key=lambda x: (-counts[x], x)) for w, o in near.items() if o}
    form = {w: b for w, b in best.items() if counts[b] >= 2 * counts[w]}

    def root(word):
        while word in form:
            word = form[word]
        return word

    return {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def _made_words():
    draw = random.Random(3)
    words = ["".join(draw.choices("abé", k=draw.randint(0, 8))) for _ in range(9000)]
    long = "".join(draw.choices("xyz", k=33))
    lengths = [long[:n] for n in (31, 32, 33)] + [long + "q", long + "r", long + "qq", long[:-1] + "q", "v" + long[1:], long * 40, long * 40 + "s"]
    return words + [w for i, w in enumerate(lengths) for _ in range(3 + 4 * i)] + [None, None, None]


@pytest.mark.parametrize("min_chars", [1, 4, 5])
def test_forms_are_those_of_all_pairs(spark, min_chars):
    words = _made_words()
    table = spark.createDataFrame([(w, 1, "x") for w in words], "word string, n int, form string").repartition(3)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(table, min_chars).collect()}
    assert got == _expected_forms(words, min_chars, 3)
    assert spelling.spelling_variants(table.limit(0)).count() == 0


def test_large_groups_are_compared_in_parts(spark):
    words = [w for w, n in Counter(w for w in _made_words() if w).items() if n > 1]
    table = spark.createDataFrame([(w, i + 1) for i, w in enumerate(words)], "word string, n long")
    whole, parts = (sorted(map(tuple, spelling.near_words(table, 1, block).collect())) for block in (10_000, 50))
    assert whole == parts and len(whole) > 100


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Don't STOP Überall ÀB_c d2e"), (2, None), (3, ""), (4, "日本")], "doc_id long, text string")
    assert [tuple(r) for r in spelling.text_words(docs).collect()] == [(1, w) for w in ["don", "t", "stop", "Überall", "Àb", "c", "d", "e"]]
