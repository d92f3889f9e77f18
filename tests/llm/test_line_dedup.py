"""Line dedup against a brute-force search for repeated runs."""

import random

from schoolreach.llm.line_dedup import without_repeated_lines


def brute(documents, least=8):
    """Texts after deleting every run of whole lines that starts earlier elsewhere."""
    texts = {}
    for doc, text in sorted(documents, key=lambda r: (r[0] is not None, r[0] or 0)):
        texts[doc] = (text or "").split("\n")
    seen, out = set(), {}
    for doc, lines in texts.items():
        full = [i for i, line in enumerate(lines) if line.split()]
        gone = set()
        for a in range(len(full)):
            for b in range(a + 1, len(full) + 1):
                if sum(len(lines[i].split()) for i in full[a:b]) >= least:
                    run = tuple(lines[i] for i in full[a:b])
                    if run in seen:
                        gone.update(full[a:b])
                    seen.add(run)
        out[doc] = "\n".join(line for i, line in enumerate(lines) if i not in gone)
    return out


def test_equals_brute_force(spark):
    chance = random.Random(11)
    pool = [" ".join(f"w{chance.randrange(90)}" for _ in range(chance.choice([0, 1, 1, 2, 3, 5, 8, 20]))) for _ in range(60)]
    documents = [(None, pool[7]), (0, ""), (1, " \n\n "), (2, "\n".join(["a b"] * 30)), (3, "\n".join(["a b"] * 9)),
                 (4, "one long line of more than eight words in all\n" * 3)]
    for i in range(5, 60):
        lines = []
        for _ in range(chance.randrange(6)):
            start = chance.randrange(60)
            lines += pool[start:start + chance.randrange(1, 9)] + [f"unique {i} {chance.random()}"] * chance.randrange(2)
        documents.append((i, "\n".join(lines)))
    documents.append((70, documents[20][1]))
    rows = spark.createDataFrame([(*d, 5, "x") for d in documents], "doc_id long, text string, at int, line string")
    found = without_repeated_lines(rows)
    assert found.columns == rows.columns
    assert {r["doc_id"]: r["text"] for r in found.collect()} == brute(documents)


def test_short_lines_at_both_ends_of_a_run_go_too(spark):
    run = "Dear all\nthis long line has more than eight words in it\nKind\nregards"
    rows = spark.createDataFrame([(1, run), (2, run), (3, f"new\n{run}\nregards")], "doc_id long, text string")
    assert {r["doc_id"]: r["text"] for r in without_repeated_lines(rows).collect()} == {1: run, 2: "", 3: "new\nregards"}


def test_nulls_repeated_rows_and_empty_tables(spark):
    line = "eight words are enough for a whole run here"
    rows = spark.createDataFrame([(2, None), (1, line), (1, line), (3, line), (3, "other")], "doc_id long, text string")
    found = sorted((tuple(r) for r in without_repeated_lines(rows).collect()), key=repr)
    assert found == [(1, line), (1, line), (2, None), (3, ""), (3, "other")]
    assert without_repeated_lines(rows.limit(0)).count() == 0


def test_long_documents(spark):
    lines = [f"line {i} of a document that has very many lines" for i in range(30_000)]
    rows = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join([*lines[100:], "new"]))], "doc_id long, text string")
    assert {r["doc_id"]: len(r["text"].split("\n")) for r in without_repeated_lines(rows).collect()} == {1: 30_000, 2: 1}
