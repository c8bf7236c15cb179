"""Patience alignment and the lines it removes."""

import random

from tallyloom.llm.lines import common_blocks, patience_match, remove_shared_lines


def test_alignment():
    assert patience_match([1, 2, 3], [1, 2, 3]) == [0, 1, 2]
    assert patience_match([9, 1, 2, 8, 3], [1, 2, 7, 3, 6]) == [1, 2, 4]
    assert patience_match([5, 5, 1, 5], [5, 1, 5, 5]) == [0, 2, 3]
    assert patience_match([], [1]) == [] and patience_match([1], []) == []
    rng = random.Random(2)
    for _ in range(300):
        a, b = ([rng.randrange(12) for _ in range(rng.randrange(15))] for _ in range(2))
        rest = iter(b)
        assert all(x in rest for x in (a[i] for i in patience_match(a, b)))  # a common subsequence
    assert common_blocks([1, 2, 3, 4], [6, 6, 1, 1], [1, 2, 9, 4], 10) == [0, 1]


def test_repeated_and_moved_lines():
    u, v, x, y, z, p, q = range(7)
    assert patience_match([u, p, v], [x, p, y, p, z]) == [1]
    assert patience_match([u, p, q, v], [x, p, y, q, z, p, y, q, x]) == [1, 2]
    assert common_blocks([u, p, v], [12] * 3, [x, p, y, p, z], 10) == [1]
    assert common_blocks([p, x, p, y], [12] * 4, [u, p, v], 10) == [0, 2]
    assert common_blocks([p, q, x, p, q, y, q], [6] * 7, [u, p, q, v], 10) == [0, 1, 3, 4]
    assert common_blocks([p, q, x, y], [6] * 4, [x, y, u, p, q], 10) == [0, 1, 2, 3]
    rng = random.Random(3)
    for _ in range(300):
        a, b = ([rng.randrange(6) for _ in range(rng.randrange(12))] for _ in range(2))
        words = [3 + 2 * h for h in a]
        held = {k for i in range(len(a)) for j in range(i + 1, len(a) + 1) if sum(words[i:j]) >= 10
                and any(a[i:j] == b[m : m + j - i] for m in range(len(b))) for k in range(i, j)}
        assert held <= set(common_blocks(a, words, b, 10))


def test_blocks_go_from_later_documents_only(spark):
    def line(name, n=6):
        return " ".join(f"{name}{i}" for i in range(n))

    block = [line("a"), "", line("b")]
    texts = {
        5: [line("x"), *block, line("y")], 3: [*block, line("z")], 8: ["w", *block], 9: block, 10: [line("b")], 11: [line("x", 12), "short"],
        12: ["short", line("x", 12)], 13: ["short"], 14: [line("b") + " "],
    }
    rows = [(i, "\n".join(t), "k") for i, t in texts.items()] + [(1, None, "k"), (2, "", "k"), (20, "\n\n", "k")]
    rows += [(100 + i, "\n".join([line("hot", 11), f"own {i}"]), "k") for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, first string").repartition(3)
    out = {r.doc_id: r for r in remove_shared_lines(docs).collect()}
    assert len(out) == len(rows)
    assert out[3].text == "\n".join(texts[3]) and out[11].text == "\n".join(texts[11]) and out[14].text == line("b") + " "
    assert out[5].text == f"{line('x')}\n\n{line('y')}" and out[5].removed_lines == [1, 3]
    assert (out[8].text, out[9].text, out[10].text) == ("w\n", "", line("b"))
    assert (out[12].text, out[13].text) == ("short", "short")
    assert (out[1].text, out[2].text, out[20].text) == (None, "", "\n\n")
    assert out[100].text.startswith("hot0") and all(out[100 + i].text == f"own {i}" for i in range(1, 50))
    assert remove_shared_lines(docs.limit(0)).count() == 0


def test_block_of_lines_that_first_occurred_apart(spark):
    a, b, c = ("one two three four five six seven eight nine", "five more words stand here", "and three more")
    texts = {1: [a, "x"], 2: ["y", b], 3: [c], 4: ["z", a, b, "", c], 5: ["own", a, b, c, "end"], 6: [a, b, c], 7: [b, c]}
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in texts.items()], "doc_id long, text string")
    out = {r.doc_id: r.text for r in remove_shared_lines(docs).collect()}
    assert out == {**{i: "\n".join(t) for i, t in texts.items()}, 5: "own\nend", 6: ""}


def test_every_run_that_an_earlier_text_holds_is_cut(spark):
    rng = random.Random(12)
    pool = [" ".join(f"w{i}" for _ in range(rng.choice([1, 3, 4, 6, 11]))) for i in range(40)]
    texts = {i: [rng.choice(pool) for _ in range(rng.randint(1, 9))] for i in range(120)}
    for i in range(20, 120, 3):  # copies of a part of an earlier text
        part = texts[rng.randrange(i)]
        texts[i][1:1] = part[rng.randrange(len(part)) :]
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in texts.items()], "doc_id long, text string")
    out = {r.doc_id: set(r.removed_lines) for r in remove_shared_lines(docs).collect()}
    seen, lines = set(), set()
    for i, t in texts.items():
        runs = [(a, b) for a in range(len(t)) for b in range(a + 1, len(t) + 1) if len(" ".join(t[a:b]).split()) >= 10]
        held = {k for a, b in runs if tuple(t[a:b]) in seen for k in range(a, b)}
        assert held <= out[i] and all(t[k] in lines for k in out[i]), i
        assert held or not out[i]
        seen |= {tuple(t[a:b]) for a, b in runs}
        lines |= set(t)


def test_common_lines_of_a_very_long_first_text(spark):
    long_line = " ".join(["all rights reserved"] * 5)
    first = "\n".join([*(f"line {i} of the long text" for i in range(20_000)), "footer", long_line])
    docs = spark.createDataFrame([(0, first)] + [(i, f"own {i}\nfooter\n{long_line}") for i in range(1, 1001)], "doc_id long, text string")
    assert remove_shared_lines(docs).where("text like 'own%' and not text like '%rights%'").count() == 1000
