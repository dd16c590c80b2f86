"""Near duplicates in groups that are cut into blocks, most of them empty."""

from cardwarden.llm import near_duplicates


def test_links_are_counted_once_when_most_blocks_are_empty(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 150)
    # Invented long texts: 40 groups of three near copies, each group in six blocks or more.
    rows = [(g * 3 + i, " ".join(f"g{g}w{w}" for w in range(300)) + f" end{i}") for g in range(40) for i in range(3)]
    got = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.class_id, r.n_links) for r in got} == {(i, i - i % 3, 2) for i, _ in rows}


def test_many_short_texts_of_one_template_meet_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 50)
    # Invented notices that differ in one word of 60; the last one differs in every other word.
    notice = [f"word{i}" for i in range(60)]
    rows = [(n, " ".join(notice[:30] + [f"number{n}"] + notice[30:])) for n in range(400)] + [(400, " ".join(notice[::2]))]
    got = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.class_id, r.n_links) for r in got} == {(n, 0, 399) for n in range(400)} | {(400, 400, 0)}
