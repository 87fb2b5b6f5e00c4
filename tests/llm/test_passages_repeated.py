import random

import pytest

from bonusgrid.llm.passages import remove_repeated_passages


def remove(rows, length):
    """The same by a table of all strings."""
    first, versions = {}, {}
    for doc_id, text in rows:
        if doc_id is not None:
            versions.setdefault(doc_id, (text or "").encode())
    for doc_id in sorted(versions):
        data = versions[doc_id]
        for k in range(len(data) - length + 1):
            first.setdefault(data[k: k + length], (doc_id, k))
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        if doc_id is not None:
            for k in range(len(data) - length + 1):
                if first[data[k: k + length]] != (doc_id, k):
                    gone[k: k + length] = b"\1" * length
        kept = bytes(b for b, g in zip(data, gone) if not g)
        yield doc_id, len(data), len(data) - len(kept), sum(1 for k, g in enumerate(gone) if g and not (k and gone[k - 1])), kept


def made_up_texts():
    """Texts of random letters that quote each other, repeat themselves and hold odd characters."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefgé", k=draw.randint(1, 8))) for _ in range(60)]
    passages = [" ".join(draw.choices(words, k=n)) for n in (5, 12, 15, 20, 40, 90)]
    rows = [(0, None), (1, ""), (2, "x" * 99), (3, "x" * 100), (4, "x" * 730), (5, "ab" * 400), (6, "=-=" * 90 + "end"),
            (None, "x" * 300), (7, "ba" * 60), (8, "日本語テキスト" * 40)]
    for doc_id in range(10, 90):
        parts = [draw.choice(passages) if draw.random() < 0.5 else " ".join(draw.choices(words, k=draw.randint(1, 60)))
                 for _ in range(draw.randint(1, 6))]
        rows.append((doc_id, " ".join(parts)))
    return rows + [rows[20], (200, rows[30][1]), (201, rows[30][1])]


@pytest.mark.parametrize("group_pieces", [1 << 16, 3])
def test_repeated_passages_match_a_table_of_strings(documents, group_pieces):
    rows = made_up_texts()
    found = remove_repeated_passages(documents(rows), 100, group_pieces).collect()
    assert sorted(((r[0], r[1], r[2], r[3], bytes(r[4])) for r in found), key=repr) == sorted(remove(rows, 100), key=repr)


def test_other_lengths_and_no_rows(documents):
    rows = made_up_texts()[:40]
    found = remove_repeated_passages(documents(rows), 40).collect()
    assert sorted(((r[0], r[1], r[2], r[3], bytes(r[4])) for r in found), key=repr) == sorted(remove(rows, 40), key=repr)
    assert remove_repeated_passages(documents([])).count() == 0
