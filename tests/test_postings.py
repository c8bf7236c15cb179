"""Posting lists of words, on events made up here."""

from collections import defaultdict

from compare import rows_shuffled

from tallyloom.plans import words


def test_postings_are_moved_as_lists(spark, tmp_path):
    ids = [*range(0, 1500), *range(99_900, 100_200), *range(450_000, 450_300), -7, -8]
    texts = {i: " ".join(["a b", "c c", "the"][: 1 + i % 3] + [f"w{i % 20}"]) for i in ids}
    rows = [(i, t.encode()) for i, t in texts.items()]
    spark.createDataFrame(rows + rows[:200], "event_id long, body binary").repartition(2).write.parquet(f"{tmp_path}/stream_events.parquet")
    spark.createDataFrame([(1, "/stop", 1, "the")], "list_id long, list_path string, line_no int, entry string").write.parquet(f"{tmp_path}/stop_lists.parquet")
    wanted = defaultdict(list)
    for i in sorted(texts):
        for word in set(texts[i].split()) - {"the"}:
            wanted[word].append(i)

    whole = words.inverted_index(spark, str(tmp_path), "/stop")
    assert rows_shuffled(whole) < len(ids)
    assert {r.word: r.event_ids for r in whole.collect()} == wanted
    blocks = words.inverted_index_blocks(spark, str(tmp_path), 70, "/stop")
    assert rows_shuffled(blocks) < len(ids)
    cut = {(w, n // 70): found[n : n + 70] for w, found in wanted.items() for n in range(0, len(found), 70)}
    assert {(r.word, r.block): r.event_ids for r in blocks.collect()} == cut
