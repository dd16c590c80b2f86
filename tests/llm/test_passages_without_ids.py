"""Repeated passages in tables where many rows have no id."""

from cardwarden.llm import substring_dedup


def test_rows_without_an_id_are_searched_by_their_own_passages(spark, monkeypatch):
    original = substring_dedup._repeated_keys

    def checked_keys(length, window):
        run = original(length, window)

        def checked(batches):
            def bounded():
                for batch in batches:
                    if "keys" in batch.schema.names:
                        for keys, text in zip(batch["keys"].to_pylist(), batch["text"].to_pylist()):
                            assert len(keys) <= len(text.split())
                    yield batch

            return run(bounded())

        return checked

    monkeypatch.setattr(substring_dedup, "_repeated_keys", checked_keys)
    # Invented texts: each of 200 passages stands in two rows without an id, the first also in a row with one.
    passage = lambda n: " ".join(f"p{n}w{i}" for i in range(60))
    rows = [(None, f"{passage(i // 2)} own{i}") for i in range(400)] + [(7, passage(0)), (8, passage(0)), (None, passage(0))]
    got = substring_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    kept = sorted(r.kept_text for r in got)
    assert kept == sorted(["", "", passage(0), "own0", "own1", *(t for _, t in rows[2:400])])
