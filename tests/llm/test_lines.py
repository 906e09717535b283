from chartflow.llm import lines


def cleaned(docs):
    rows = lines.remove_repeated_lines(docs).select("row.doc_id", "text", "n_lines", "n_removed").collect()
    return sorted(((r.doc_id, r.text, r.n_lines, r.n_removed) for r in rows), key=str)


def test_later_occurrences_go(rows):
    docs = rows(
        "doc_id long, text string, earlier string, n_lines string",
        [
            (1, "a\nb\nc\nd\nown 1", "clash", ""),
            (2, "own 2\n a\nb \n\nc\nd\nend", "clash", ""),
            (3, "a\nb\nx\nc\nd", "clash", ""),
            (4, "q\nr\ns\nq\nr\ns", "clash", ""),
            (5, None, "clash", ""),
            (6, "", "clash", ""),
            (7, "a\nb", "clash", ""),
            (8, "b\nc\nd", "clash", ""),
        ],
    )
    assert cleaned(docs) == [
        (1, "a\nb\nc\nd\nown 1", 5, 0),
        (2, "own 2\nend", 6, 4),
        (3, "a\nb\nx\nc\nd", 5, 0),
        (4, "q\nr\ns", 6, 3),
        (5, None, 0, 0),
        (6, "", 0, 0),
        (7, "a\nb", 2, 0),
        (8, "", 3, 3),
    ]


def test_rows_of_one_document_and_without_id(rows):
    text = "a\nb\nc"
    docs = rows("doc_id long, text string", [(1, text), (1, text), (None, text), (2, text)])
    assert cleaned(docs) == [(1, text, 3, 0), (1, text, 3, 0), (2, "", 3, 3), (None, "", 3, 3)]
    assert cleaned(docs.where("doc_id IS NULL")) == [(None, text, 3, 0)]
    assert cleaned(docs.limit(0)) == []


def test_short_texts_and_long_lines(rows):
    long, half = " ".join(f"w{i}" for i in range(51)), [" ".join(f"{k}{i}" for i in range(26)) for k in "ab"]
    texts = [f"{long}\none\n{half[0]}\n{half[1]}", f"two\n{long}\nthree", "\n".join(["four", *half, "five"]), "\n".join(half), "six\nseven", "six\n\nseven", "six", f"{half[0]}\neight"]
    docs = rows("doc_id long, text string", list(enumerate(texts)))
    assert [(r[1], r[3]) for r in cleaned(docs)] == [(texts[0], 0), ("two\nthree", 1), ("four\nfive", 2), ("", 2), (texts[4], 0), ("", 2), (texts[6], 0), (texts[7], 0)]
